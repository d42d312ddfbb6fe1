"""Predefined reports over a folder of text tables, each a function of ``(spark, folder)``.

Texts and spans are reduced to counts and digests, so that two runs can be compared row by row.
Where a result is expressible in SQL, a ``*_SQL`` constant holds a naive DuckDB reference query.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from loanflow.llm.chat import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_texts,
)
from loanflow.llm.decontamination import find_contamination
from loanflow.llm.divergence import SourceProfiles
from loanflow.llm.documents import read_text_table
from loanflow.llm.language import LanguageProfiles
from loanflow.llm.manifest import FANOUT, proof_digest, verify_texts
from loanflow.llm.packing import pack_near_copies_apart
from loanflow.llm.quality import assess_quality
from loanflow.llm.repeats import remove_repeated_substrings
from loanflow.llm.secrets import PATTERN_KINDS, find_secrets
from loanflow.llm.sharding import SHARD, SLOT, document_size, write_shards
from loanflow.llm.simhash import find_near_duplicate_groups
from loanflow.llm.token_files import TokenFiles
from loanflow.llm.tokenizing import TextEncoder
from loanflow.llm.toxicity import ToxicityModel
from loanflow.sources.storage import DataRoot


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained with 20% of the labels held out."""
    docs = _read_texts(spark, folder)
    held_out = _id_hash_bucket(5) == 0
    model = ToxicityModel.fit(
        docs, read_text_table(spark, folder, "labels").where(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from profiles fitted with 25% of the documents held out."""
    held_out = _id_hash_bucket(4) == 2
    profiles = LanguageProfiles.fit(
        read_text_table(spark, folder, "documents").where(~held_out)
    )
    return profiles.identify(_read_texts(spark, folder)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Format conversations, then hash the turns and loss texts parsed back from the output.

    Spark can only hash data that fits in a single value, so the parts of a very long conversation
    are streamed in order through incremental hashes instead of being concatenated.
    """
    chats = format_chats(turns, template, max_turns)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_texts = extract_loss_texts(col("text"), col("loss_spans"), template)
    parsed = parse_turns(col("text"), template, col("open_role"))
    parts = chats.withColumn("turns", parsed).select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        array_join(loss_texts, "").alias("trained"),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    single_part = parts.where("n_parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
    multi_part = parts.where("n_parts > 1")
    if multi_part.isEmpty():
        return single_part
    schema = single_part.schema.toNullable()
    sorted_parts = multi_part.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part.union(
        sorted_parts.mapInArrow(partial(_digest_parts, to_arrow_schema(schema)), schema)
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression ratios and quality filter result."""
    return assess_quality(_read_texts(spark, folder)).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 100+ bytes, and hash the remainder."""
    return remove_repeated_substrings(_read_texts(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids, and read back each document's offset, length and CRC-32."""
    root = DataRoot.scratch(spark, "tokens")
    stored = TokenFiles.write(
        _read_texts(spark, folder), root, TextEncoder(spark)
    ).documents()
    checksum = arrow_udf(_checksums, "bigint")("ids")
    return stored.select("doc_id", "start", "n_tokens", checksum.alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matching item ids."""
    leaks = find_contamination(
        _read_texts(spark, folder), read_text_table(spark, folder, "benchmark")
    )
    return leaks.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_LEAKS_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT *, least(len(words), 10) AS width
    FROM (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
), item_windows AS (
    SELECT item, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS place
        FROM docs, (SELECT DISTINCT width FROM items)
    )
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(place, place + width)) AS word_no
        FROM doc_windows JOIN item_windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(list_count(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    found IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's placement in 2,048-token sequences, with near duplicates separated."""
    return pack_near_copies_apart(
        read_text_table(spark, folder, "documents"), TextEncoder(spark)
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's distances to same-language sources and its top 50 distinctive terms."""
    return divergence_report(
        SourceProfiles.of(read_text_table(spark, folder, "documents"))
    )


def divergence_report(profiles: SourceProfiles) -> DataFrame:
    """Union source distances (``part`` = 'pair') with distinctive terms (``part`` = 'term')."""
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "distance AS value", "rank"
    )
    terms = profiles.distinctive_terms()
    return pairs.union(
        terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank")
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write eight byte-balanced shards, and read back each document's location, size and CRC-32.

    ``law`` names the balancing criterion. Adding a ninth shard would move every shard boundary, so
    no assignment can be guaranteed after resharding and ``grown_shard`` is null.
    """
    stored = write_shards(
        read_text_table(spark, folder, "documents"), DataRoot.scratch(spark, "shards")
    )
    return stored.select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        SHARD,
        SLOT,
        lit(None).cast("int").alias("grown_shard"),
    )


def manifest_report(docs: DataFrame, received: str, fanout: int = FANOUT) -> DataFrame:
    """Return each document's manifest entry and whether its ``received`` text is unmodified."""
    return verify_texts(docs, received, fanout).select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest(col("proof")).alias("proof_sha256"),
        *("folded_root", "verified"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_table(spark, folder, "documents").select("doc_id", "text")


def _id_hash_bucket(n_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_buckets


def _digest_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one `chat_digests` row per conversation, reading the sorted parts one at a time."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            turns_hash.update(part["lines"].encode())
            loss_hash.update(part["trained"].encode())
            row["n_turns"] += part["n_turns"]
            row["loss_chars"] += len(part["trained"])
            row["formatted_chars"] += part["formatted_chars"]
        row |= {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)


def _checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )
