"""Synthetic loans with a known signal for model tests."""

from pyspark.sql import DataFrame, SparkSession

from loanflow.frames import materialize
from loanflow.schemas import LOAN_ID

FEATURES = ["noise", "risk", "flat"]


def make_synthetic_loans(spark: SparkSession) -> DataFrame:
    """Generate loans whose default probability depends only on ``risk``."""

    def uniform_expr(salt):
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000"

    return materialize(
        spark.range(1200).selectExpr(
            f"string(id) AS {LOAN_ID}",
            f"{uniform_expr(1)} AS noise",
            f"{uniform_expr(2)} AS risk",
            "1D AS flat",
            f"int({uniform_expr(3)} < pow({uniform_expr(2)}, 3)) AS defaulted",
            "id < 800 AS is_train",
        )
    )
