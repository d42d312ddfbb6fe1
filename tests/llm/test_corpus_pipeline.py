from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from loanflow.llm.documents import SCHEMAS
from loanflow.llm.packing import assemble_sequences
from tests.comparing import get_physical_plan
from tests.llm.conftest import CONFLICTING_COLUMNS
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_document_rows, generate_prose

# A synthetic benchmark item and a fake credential.
BENCHMARK_ITEM = generate_prose(100, 25)
SECRET = "0123456789abcdef" * 2

CLEAN_ROWS = [
    (1, generate_prose(1, 300)),
    (2, generate_prose(2, 3000)),
    (None, generate_prose(3, 80)),
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    (3, None),
    (4, "buy now " * 200),
    (5, f"{generate_prose(2, 3000)} more"),
    (6, f"{generate_prose(6, 90)} {BENCHMARK_ITEM[:-1]}. {generate_prose(7, 90)}"),
    (7, f'{generate_prose(8, 90)} token = "{SECRET}"'),
]


@pytest.fixture
def folder(table, with_clashes, tmp_path):
    docs = with_clashes(table(to_document_rows(ROWS), DOCUMENTS_SCHEMA))
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    items = table([(0, BENCHMARK_ITEM[:-1])], SCHEMAS["benchmark"])
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(
    spark, either_size, folder, root, tokenizer
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert get_physical_plan(result).count("ArrowEvalPython") <= 1
        docs = root.write(name, result)
        assert docs.dtypes == input_dtypes
        assert set(docs.select(CONFLICTING_COLUMNS).collect()) == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }
        texts[name] = sorted(
            docs.select("doc_id", "text").collect(), key=lambda row: row[0] or 0
        )

    assert [row.doc_id for row in texts["quality_rules"]] == [None, 1, 1, 2, 5, 6, 7]
    assert [row.doc_id for row in texts["near_duplicates"]] == [None, 1, 2, 6, 7]
    final_texts = dict(texts["secret_redaction"])
    assert final_texts == dict(CLEAN_ROWS) | {
        6: f"{generate_prose(6, 90)} \n. {generate_prose(7, 90)}",
        7: f'{generate_prose(8, 90)} token = "[REDACTED]"',
    }
    packed = corpus_pipeline.run(spark, folder)
    token_ids = defaultdict(list)
    sequences = {row.bin_id: row.ids for row in assemble_sequences(packed).collect()}
    for chunk in packed.orderBy("piece").collect():
        token_ids[chunk.doc_id] += sequences[chunk.bin_id][chunk.bin_offset :][
            : chunk.n_tokens
        ]
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == final_texts
    assert {ids[-1] for ids in token_ids.values()} == {0}


def test_every_stage_handles_empty_input(spark, folder, table):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table([], DOCUMENTS_SCHEMA), folder).collect() == []


def test_does_not_overwrite_existing_output(spark, root, sample_book):
    root.store("quality_rules", spark.range(3))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        corpus_pipeline.run_pipeline(root, sample_book)
    assert root.read("quality_rules").count() == 3
