"""Temporary Spark session configuration overrides for tests."""

from contextlib import contextmanager

from loanflow.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY

# Force the large-data code paths on small tables: range splitting, salted joins, no broadcast.
LARGE_DATA_CONF = {
    ROWS_PER_TASK_KEY: "20",
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def changed(spark, settings):
    """Apply ``settings`` to the session and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
