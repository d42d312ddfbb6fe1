from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from loanflow.operators.reshape import replicate_rows
from tests.comparing import assert_same_rows


def test_replicate_rows_assigns_consecutive_indices_across_blocks(table):
    counts = [1, 2, 100_000, 100_001, 250_000]
    replicated_df = replicate_rows(
        table([(n,) for n in counts], "n bigint"), "n", "copy"
    )
    stats_df = replicated_df.groupBy("n").agg(
        count("*"), count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    assert_same_rows(stats_df, [(n, n, n, 1, n) for n in counts])
