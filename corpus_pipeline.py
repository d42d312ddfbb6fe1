"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory, and its
result is persisted. All stages except the last preserve their input columns, regardless of name,
and return an empty DataFrame for empty input. Texts are never truncated on read.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loanflow.llm.decontamination import remove_contamination
from loanflow.llm.documents import read_text_table
from loanflow.llm.packing import pack_tokens
from loanflow.llm.quality import filter_by_quality
from loanflow.llm.secrets import redact_secrets
from loanflow.llm.simhash import SimHash, drop_near_duplicates
from loanflow.llm.tokenizing import TextEncoder
from loanflow.session import build_session
from loanflow.sources.storage import DataRoot


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive and incompressible documents, including null and empty texts.

    The filter depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per group.

    Rows with a null id are always kept. Null, empty and blank texts are duplicates of each other.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that are more than half contaminated.

    Null texts and documents that are exactly half contaminated are kept. Rows are evaluated
    independently, so duplicates get the same result.
    """
    return remove_contamination(docs, read_text_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null texts remain null."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, returning one row per chunk with its position and ``ids``.

    Chunks within a sequence are contiguous. Null and empty texts encode to a single end token,
    duplicate rows go to different sequences, and chunks of equal length are ordered by hash.
    """
    return pack_tokens(docs, TextEncoder(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    return run_pipeline(DataRoot.scratch(spark, "corpus"), sf_dir)


def run_pipeline(root: DataRoot, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to ``root/<stage>`` for the next to read.

    Never overwrites: fails if ``root`` already contains a stage's output.
    """
    docs = read_text_table(root.spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(root.spark, docs, sf_dir)
        result.write.parquet(root.path(name))
        docs = root.read(name, result.schema)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, clean and pack a corpus.")
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(
        DataRoot.at(build_session("corpus pipeline"), arguments.output),
        arguments.tables,
    )
