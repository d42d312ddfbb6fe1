"""Parse and validate raw loan files: 32 pipe-delimited fields with no header or quoting.

Spark's CSV reader pads short lines, truncates long ones and accepts numbers such as '1,204.50', so
corrupt files would load silently. This module either parses each line or rejects it with a
reason. Both paths use row-level expressions, so they work on batch and streaming DataFrames.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from loanflow import schemas
from loanflow.functions.columns import nested_literal
from loanflow.functions.text import is_castable
from loanflow.sources.buckets import QUARANTINE

RAW_LINE = "raw_line"

# Patterns for values that are always safe to cast: they have too few digits to overflow their type.
_SIMPLE_FIELD_PATTERNS = {
    "string": r"[^|]++",
    "int": r"-?+[0-9]{1,9}+(?:\.0++)?+",
    "bigint": r"-?+[0-9]{1,18}+(?:\.0++)?+",
    "double": r"-?+[0-9]{1,300}+(?:\.[0-9]++)?+",
}


@dataclass(frozen=True)
class FileLayout:
    """The declared schema of a raw file type.

    ``fields`` lists the leading fields in file order; the rest, up to ``n_fields``, are skipped.
    ``table`` lists the same fields in the column order of the parsed table.
    """

    name: str
    fields: StructType
    table: StructType
    month: str
    n_fields: int = 32

    @property
    def keys(self) -> list[str]:
        """The key fields, which must not be empty, in file order."""
        return [
            name for name in self.fields.names if name in (schemas.LOAN_ID, self.month)
        ]

    @property
    def type_names(self) -> dict[str, str]:
        """The SQL type of each named field, in file order."""
        return {field.name: field.dataType.simpleString() for field in self.fields}


ORIGINATION_LAYOUT = FileLayout(
    "origination",
    schemas.ORIGINATION_FILE_SCHEMA,
    schemas.ORIGINATION_SCHEMA,
    schemas.FIRST_PAYMENT,
)
PERFORMANCE_LAYOUT = FileLayout(
    "performance",
    schemas.PERFORMANCE_SCHEMA,
    schemas.PERFORMANCE_SCHEMA,
    schemas.REPORTING_MONTH,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw files as rows of ``line_id``, ``file_name`` and ``raw_line``.

    ``path`` is a text file, directory or glob, or a ``.parquet`` archive that already has these
    columns. ``line_id`` increases with line order. For text input it is a struct of file path,
    split offset and row ID, since sequential numbering would require another pass over the files.
    """
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(schemas.LINES_SCHEMA).parquet(path)
    else:
        row_id = monotonically_increasing_id().alias("row")
        position = struct("_metadata.file_path", "_metadata.file_block_start", row_id)
        lines = spark.read.text(path).select(
            position.alias("line_id"),
            "_metadata.file_name",
            col("value").alias(RAW_LINE),
        )
    # Parsing a line costs far more than shuffling it, so repartition when a few unsplittable
    # files (e.g. gzip) would leave most cores idle.
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * lines.rdd.getNumPartitions() <= n_cores:
        return lines.repartition(n_cores, "line_id")
    return lines


def parse_lines(
    lines: DataFrame, layout: FileLayout, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the valid lines, with ``raw_line`` replaced by typed columns.

    Empty fields become null and strings are kept verbatim, including quotes and spaces. With a
    subset of ``columns``, each line is still fully validated but only split as far as needed.
    """
    passthrough_cols = [name for name in lines.columns if name != RAW_LINE]
    columns = columns or layout.table.names
    fields = _nullable_fields(max(map(layout.fields.names.index, columns)) + 1)
    valid_df = lines.filter(_fault(layout).isNull()).withColumn("_fields", fields)
    return valid_df.selectExpr(
        *passthrough_cols, *(_cast_field_sql(layout, name) for name in columns)
    )


def get_rejected_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Return the lines that `parse_lines` drops, unchanged, with a rejection reason.

    ``reason`` is the first failed check among 'field_count', 'empty_key' and 'bad_number', and
    ``column_name`` is the leftmost field that fails it.
    """
    validated_df = validate_lines(lines.filter(_fault(layout).isNotNull()), layout)
    return validated_df.select(f"{QUARANTINE}.*")


def validate_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Validate each line once, parsing valid lines as in `parse_lines` and flagging the rest.

    For an invalid line, the `QUARANTINE` column holds its `get_rejected_lines` row.
    """
    passthrough_cols = [name for name in lines.columns if name != RAW_LINE]
    error = col("_fault")
    source = lit(layout.name).alias("source_name")
    rejection = struct(
        source,
        *passthrough_cols,
        RAW_LINE,
        size(_fields()).alias("n_fields"),
        "_fault.*",
    )
    validated_df = lines.withColumn("_fault", _fault(layout)).withColumns(
        {
            "_fields": when(error.isNull(), _nullable_fields(layout.n_fields)),
            QUARANTINE: when(error.isNotNull(), rejection),
        }
    )
    cast_exprs = (_cast_field_sql(layout, name) for name in layout.table.names)
    return validated_df.selectExpr(*passthrough_cols, *cast_exprs, QUARANTINE)


@contextmanager
def sorted_out(
    lines: DataFrame, layout: FileLayout
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a micro-batch's parsed and rejected lines, caching it until the context exits."""
    validated_df = validate_lines(lines, layout).persist()
    is_valid = col(QUARANTINE).isNull()
    try:
        rejected_df = validated_df.filter(~is_valid).select(f"{QUARANTINE}.*")
        yield validated_df.filter(is_valid).drop(QUARANTINE), rejected_df
    finally:
        validated_df.unpersist()


def read_delimited(
    spark: SparkSession,
    path: str,
    layout: FileLayout,
    max_rows: int | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Read and parse raw files. ``max_rows`` is for previews: it can truncate a loan's history."""
    parsed_df = parse_lines(read_lines(spark, path).select(RAW_LINE), layout, columns)
    return parsed_df if max_rows is None else parsed_df.limit(max_rows)


def _fields(max_parts: int = -1) -> Column:
    return split(RAW_LINE, r"\|", max_parts)


def _nullable_fields(n_leading: int) -> Column:
    # Checking for empty fields in each cast makes the generated code too large to JIT-compile.
    return transform(_fields(n_leading + 1), lambda field: when(field != "", field))


def _cast_field_sql(layout: FileLayout, name: str) -> str:
    field_sql = f"get(_fields, {layout.fields.names.index(name)})"
    type_name = layout.type_names[name]
    if type_name in ("int", "bigint"):
        field_sql = f"substring_index({field_sql}, '.', 1)"
    return f"CAST({field_sql} AS {type_name}) AS {name}"


def _fault(layout: FileLayout) -> Column:
    """Return a line's validation error as ``(reason, column_name)``, or null if it is valid.

    A fast-path regex accepts nearly every line. Only the rest are validated field by field.
    """

    def build_error(reason: str, column_name: Column) -> Column:
        return struct(lit(reason).alias("reason"), column_name.alias("column_name"))

    fields = _fields()
    error = when(col(RAW_LINE).rlike(_build_simple_line_pattern(layout)), None).when(
        size(fields) != layout.n_fields,
        build_error("field_count", lit(None).cast("string")),
    )
    for key in layout.keys:
        is_empty = fields[layout.fields.names.index(key)] == ""
        error = error.when(is_empty, build_error("empty_key", lit(key)))
    invalid_field = _find_first_invalid_numeric_field(fields, layout)
    return error.when(
        invalid_field.isNotNull(), build_error("bad_number", invalid_field)
    )


def _build_simple_line_pattern(layout: FileLayout) -> str:
    field_patterns = [
        (
            _SIMPLE_FIELD_PATTERNS[type_name]
            if name in layout.keys
            else f"(?:{_SIMPLE_FIELD_PATTERNS[type_name]})?+"
        )
        for name, type_name in layout.type_names.items()
    ]
    skipped_patterns = [r"[^|]*+"] * (layout.n_fields - len(field_patterns))
    return r"\A" + r"\|".join(field_patterns + skipped_patterns) + r"\z"


def _find_first_invalid_numeric_field(fields: Column, layout: FileLayout) -> Column:
    numeric_fields = [
        {"position": position, "name": name, "type_name": type_name}
        for position, (name, type_name) in enumerate(layout.type_names.items())
        if type_name != "string"
    ]

    def is_invalid(field: Column) -> Column:
        text = fields[field["position"]]
        can_cast = (
            when(field["type_name"] == "int", is_castable(text, "int"))
            .when(field["type_name"] == "bigint", is_castable(text, "bigint"))
            .otherwise(is_castable(text, "double"))
        )
        return (text != "") & ~can_cast

    field_specs = nested_literal(
        numeric_fields, "array<struct<position: int, name: string, type_name: string>>"
    )
    return get(F.filter(field_specs, is_invalid), 0)["name"]
