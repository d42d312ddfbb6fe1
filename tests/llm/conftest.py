import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from loanflow.llm.tokenizing import DEFAULT_VOCABULARY, TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, TEXTS_SCHEMA

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    score Score2 kept n_words secrets spans remainder fingerprint component_id node root salt shard
    key row features probability prediction raw label fold count group piece ids start lang_pred
    _rank _salt
""".split()


@pytest.fixture
def with_clashes():
    """Return a function that adds `CONFLICTING_COLUMNS` and a column with a dot in its name."""
    return lambda df: df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


@pytest.fixture
def odd_docs(table, with_clashes):
    return with_clashes(table(EDGE_CASE_ROWS, TEXTS_SCHEMA).repartition(2))


@pytest.fixture
def no_docs(table):
    return table([], TEXTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_rows(sample_book):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{sample_book}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def encoder(spark):
    return TextEncoder(spark)
