"""Tests for parsing raw delimited files. All malformed lines are synthetic."""

import csv

import pandas as pd
import pytest

from loanflow.frames import materialize
from loanflow.plans import convert
from loanflow.queries.ingest import read_csv_inferred
from loanflow.queries.tables import get_table_path
from loanflow.schemas import (
    LINES_SCHEMA,
    LOAN_ID,
    REPORTING_MONTH,
    ORIGINATION_SCHEMA,
    ORIGINATION_FILE_SCHEMA,
    PERFORMANCE_SCHEMA,
    DELINQUENCY_STATUS,
)
from loanflow.sources.buckets import read_bucketed, write_bucketed
from loanflow.sources.csv_files import (
    infer_types,
    parse_csv_lines,
    read_csv,
    read_csv_text,
)
from loanflow.sources.delimited import (
    ORIGINATION_LAYOUT,
    PERFORMANCE_LAYOUT,
    parse_lines,
    read_delimited,
    read_lines,
    get_rejected_lines,
)
from loanflow.sources.loan_files import read_loans
from tests.comparing import assert_same_rows, get_physical_plan
from tests.odd_book import format_raw_line

ARCHIVE_SCHEMA = "line_id bigint, line_no bigint, raw_line string"


def make_report_line(**fields):
    return format_raw_line(
        {LOAN_ID: "L1", REPORTING_MONTH: 200901, **fields}, PERFORMANCE_SCHEMA.names
    )


def make_loan_line(**fields):
    return format_raw_line(
        {LOAN_ID: "L1", "first_payment_date": 200901, **fields},
        ORIGINATION_FILE_SCHEMA.names,
    )


def make_lines_df(table, raw_lines):
    return table(
        [(line_id, "file", line) for line_id, line in enumerate(raw_lines)],
        LINES_SCHEMA,
    )


def test_parses_valid_integer_formats(table):
    ages = ["3", "03", "3.0", "-0", "2147483647", "-2147483648", "0" * 40 + "5.000"]
    lines = make_lines_df(table, [make_report_line(loan_age=age) for age in ages])
    parsed = parse_lines(lines, PERFORMANCE_LAYOUT).select("line_id", "loan_age")
    assert_same_rows(parsed, list(enumerate([3, 3, 3, 0, 2**31 - 1, -(2**31), 5])))
    assert get_rejected_lines(lines, PERFORMANCE_LAYOUT).isEmpty()


def test_rejects_malformed_and_out_of_range_integers(table):
    ages = [
        "3.5",
        " 7",
        "7 ",
        "+7",
        "7.",
        ".5",
        "1e3",
        "1,204",
        "NaN",
        "7\n",
        "-",
        "2147483648",
    ]
    lines = make_lines_df(table, [make_report_line(loan_age=age) for age in ages])
    rejected = get_rejected_lines(lines, PERFORMANCE_LAYOUT).select(
        "reason", "column_name"
    )
    assert_same_rows(rejected, [("bad_number", "loan_age")] * len(ages))
    assert parse_lines(lines, PERFORMANCE_LAYOUT).isEmpty()


def test_rejects_bigint_and_double_overflow(table):
    raw_lines = [
        make_loan_line(credit_score=2**63 - 1),
        make_loan_line(credit_score=2**63),
    ]
    raw_lines += [
        make_loan_line(original_interest_rate=10**308),
        make_loan_line(original_interest_rate=10**309),
    ]
    parsed = parse_lines(make_lines_df(table, raw_lines), ORIGINATION_LAYOUT)
    assert_same_rows(
        parsed.select("credit_score", "original_interest_rate"),
        [(2**63 - 1, None), (None, 1e308)],
    )


def test_rejection_reports_first_reason_and_leftmost_invalid_column(table):
    raw_lines = [
        "",
        make_loan_line() + "|",
        make_loan_line(credit_score="x", loan_sequence_number=None),
        make_loan_line(first_payment_date=None, loan_sequence_number=None),
        make_loan_line(dti_ratio="x", number_of_units="y"),
    ]
    rejected = get_rejected_lines(make_lines_df(table, raw_lines), ORIGINATION_LAYOUT)
    assert_same_rows(
        rejected.select("raw_line", "n_fields", "reason", "column_name"),
        [
            (raw_lines[0], 1, "field_count", None),
            (raw_lines[1], 33, "field_count", None),
            (raw_lines[2], 32, "empty_key", LOAN_ID),
            (raw_lines[3], 32, "empty_key", "first_payment_date"),
            (raw_lines[4], 32, "bad_number", "number_of_units"),
        ],
    )


def test_read_delimited_preserves_spaces_and_quotes(spark, tmp_path):
    lines = [
        make_report_line(**{DELINQUENCY_STATUS: status})
        for status in ("   ", '"0', None)
    ]
    (tmp_path / "reports.txt").write_text("\r\n".join(lines))
    reports = read_delimited(spark, str(tmp_path), PERFORMANCE_LAYOUT)
    assert reports.schema == PERFORMANCE_SCHEMA
    assert_same_rows(reports.select(DELINQUENCY_STATUS), [("   ",), ('"0',), (None,)])
    assert (
        read_delimited(spark, str(tmp_path), PERFORMANCE_LAYOUT, max_rows=2).count()
        == 2
    )


def test_line_ids_preserve_file_and_line_order_across_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    lines = [make_loan_line(dti_ratio=i) for i in range(90)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:20]))
    (tmp_path / "b.txt").write_text("\n".join(lines[20:]))
    sorted_rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.raw_line for row in sorted_rows] == lines

    loans = read_loans(spark, str(tmp_path), text=True)
    assert loans.schema == ORIGINATION_SCHEMA
    assert_same_rows(loans.select(LOAN_ID, "dti_ratio"), [("L1", 89)])


@pytest.mark.parametrize("damaged", [[], ["", "cut|short"]])
def test_convert_scans_raw_files_once_without_caching(
    root, tmp_path, monkeypatch, damaged
):
    (tmp_path / "origination.txt").write_text("\n".join(["no loan at all", *damaged]))
    (tmp_path / "performance.txt").write_text(
        "\n".join([make_report_line(), *damaged, make_report_line()])
    )

    def write_and_delete_source(data_root, name, df):
        plan = get_physical_plan(df)
        assert plan.count("FileScan") == 1 and "InMemoryRelation" not in plan
        stored = write_bucketed(data_root, name, df)
        (tmp_path / f"{name}.txt").unlink()
        return stored

    monkeypatch.setattr(convert, "write_bucketed", write_and_delete_source)
    row_counts = convert.convert_to_parquet(root, "origination.txt", "performance.txt")
    assert_same_rows(
        row_counts.select("source_name", "n_stored", "n_rejected"),
        [("origination", 0, 1 + len(damaged)), ("performance", 2, len(damaged))],
    )
    stored = read_bucketed(root, "performance")
    assert stored.columns == ["line_id", "file_name", *PERFORMANCE_SCHEMA.names]
    assert stored.count() == 2 and root.is_committed("performance")
    rejected = root.read("rejected/performance").select("raw_line", "reason")
    assert_same_rows(rejected, [(line, "field_count") for line in damaged])


def test_csv_drops_headers_without_udfs_and_keeps_header_like_records(
    spark, either_size, tmp_path
):
    (tmp_path / "a.csv").write_text("n,m\n1,2\nn,m\nN,M\nn,m\n")
    (tmp_path / "b.csv").write_text("N,M\n3,4\n")
    (tmp_path / "c.csv").write_text("n,m\n")
    (tmp_path / "d.csv").write_text("")
    records = read_csv_text(spark, str(tmp_path))
    assert not any(
        operator in get_physical_plan(records)
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert records.columns == ["n", "m"]
    assert_same_rows(
        records, [("1", "2"), ("3", "4"), ("N", "M"), ("n", "m"), ("n", "m")]
    )


def test_csv_schema_is_inferred_from_all_values(spark, tmp_path):
    header = "id,price.usd,grade,note,unused\n"
    (tmp_path / "a.csv").write_text(header + '1,5,4,"x, ""y""",\n\n2,6\n')
    (tmp_path / "b.csv").write_text(header + '3,"6.5",1e3,,"",surplus\n')
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert_same_rows(
        df,
        [
            (1, 5.0, "4", 'x, "y"', None),
            (2, 6.0, None, None, None),
            (3, 6.5, "1e3", None, None),
        ],
    )


def test_read_csv_keeps_whitespace_only_records(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "16"})
    (tmp_path / "a.csv").write_text("n,m\n1,2\n \n\n" + "3,4\n" * 9)
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("n", "string"), ("m", "bigint")]
    assert_same_rows(df, [("1", 2), (" ", None)] + [("3", 4)] * 9)


def test_csv_fields_preserve_special_characters(table):
    fields = ['a,"b"', "back\\", "\0", " #", "\t"]
    record = ",".join('"' + field.replace('"', '""') + '"' for field in fields)
    archive = table([(1, 1, "a,b,c,d,e"), (2, 2, record)], ARCHIVE_SCHEMA)
    assert_same_rows(parse_csv_lines(archive), [fields])


def test_archived_csv_records_match_stdlib_parser(spark, odd_book):
    df = read_csv_inferred(spark, odd_book)
    python_types = [
        {"bigint": int, "double": float, "string": str}[dtype] for _, dtype in df.dtypes
    ]
    assert python_types == [str, int, float, str, float, str, str, float]
    lines = (
        pd.read_parquet(get_table_path(odd_book, "appraisal_lines"))
        .query("line_no > 1")
        .raw_line
    )
    expected = [
        [
            cast(text) if text else None
            for cast, text in zip(python_types, record + [""] * len(python_types))
        ]
        for record in csv.reader(lines)
        if record
    ]
    assert_same_rows(df, expected)


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        ([], []),
        ([(5, 1, "a"), (2, 1, '"b,c"')], [(1, "b,c", "string", 0, 0)]),
        ([(1, 1, "a"), (2, 2, " "), (3, 3, "1")], [(1, "a", "string", 2, 0)]),
    ],
    ids=["no files", "headers only", "blank record"],
)
def test_infer_types_handles_empty_and_minimal_csv_archives(table, lines, expected):
    archive = table(lines, ARCHIVE_SCHEMA)
    assert_same_rows(infer_types(parse_csv_lines(archive)), expected)


def test_column_pruning_splits_only_leading_fields_but_validates_full_line(table):
    raw_lines = [
        make_report_line(**{DELINQUENCY_STATUS: "0"}),
        make_report_line(),
        make_report_line(interest_bearing="x"),
    ]
    lines = materialize(
        make_lines_df(table, [*raw_lines, make_report_line() + "|", "L1|200901||0"])
    )
    parsed = parse_lines(lines, PERFORMANCE_LAYOUT, [DELINQUENCY_STATUS, LOAN_ID])
    assert_same_rows(parsed, [(0, "file", "0", "L1"), (1, "file", None, "L1")])
    assert r"\|, 5)" in get_physical_plan(parsed)
