"""Text table schemas, and helpers to read the tables and keep edited documents consistent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import IntegralType

from loanflow.functions.columns import columns_of_type
from loanflow.queries.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, expected to have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(get_table_path(data_dir, name))


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Replace ``text`` where ``edited_text`` is not null, updating any integer ``n_chars``."""
    updates = {"text": coalesce(edited_text, col("text"))}
    if "n_chars" in columns_of_type(docs, IntegralType):
        n_chars = length(edited_text).try_cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(edited_text.isNull(), col("n_chars")).otherwise(
            n_chars
        )
    return docs.withColumns(updates)
