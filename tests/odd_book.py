"""A small loan dataset with a learnable signal and a wide range of edge cases.

All data, including lender names and malformed lines, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loanflow import schemas
from loanflow.schemas import (
    LOAN_AGE,
    LOAN_ID,
    REPORTING_MONTH,
    REMAINING_MONTHS,
    DELINQUENCY_STATUS,
)

POOL_LOAN_ID = "L00000"
N_LOANS = 1500

NAN, INF = float("nan"), float("inf")

# Names that differ in case, padding, Unicode normalization or quoting are distinct levels. The
# last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_NAMES = [
    "ACME",
    "acme",
    "ACME ",
    "",
    "missing",
    "nan",
    "Caf\u00e9",
    "Cafe\u0301",
]
EDGE_CASE_NAMES += ['O\'Neil "&" `Co`.\\', "\uff21 Bank", "\U0001f3e0 Bank"]

EDGE_CASE_NUMBERS = [
    "N/A",
    "1,204.50",
    " 7",
    "+7",
    "1e3",
    "7.",
    ".5",
    "3.5",
    "\u0663",
    "9" * 22,
    "-0",
]
EDGE_CASE_NUMBERS += [
    "03",
    "3.00",
    "2147483647",
    "2147483648",
    "0" * 30 + "1",
    "9" * 400,
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write all eight tables, each as three Parquet files."""
    rng = random.Random(7)
    loans = [_make_loan(rng, f"L{i:05}") for i in range(N_LOANS)]
    reports = _make_reports(rng, loans)
    tables = {
        "origination": (schemas.ORIGINATION_SCHEMA, loans),
        "performance": (schemas.PERFORMANCE_SCHEMA, reports),
        "performance_updates": (
            schemas.PERFORMANCE_UPDATES_SCHEMA,
            _make_updates(rng, reports),
        ),
        "origination_lines": (
            schemas.LINES_SCHEMA,
            _make_origination_lines(rng, loans),
        ),
        "performance_lines": (
            schemas.LINES_SCHEMA,
            _lines(rng, reports, schemas.PERFORMANCE_SCHEMA.names),
        ),
        "new_loans": (schemas.NEW_LOANS_SCHEMA, _make_new_loans(rng)),
        "scored_loans": (schemas.SCORED_LOANS_SCHEMA, _make_scores(rng)),
        "appraisal_lines": (schemas.NUMBERED_LINES_SCHEMA, _make_appraisals(rng)),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], to_arrow_schema(schema))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )


def format_raw_line(row: dict, columns: list[str]) -> str:
    """Format a row as a pipe-delimited line, padded to 32 fields."""
    values = [row.get(name) for name in columns] + [None] * (32 - len(columns))
    return "|".join(
        "" if value in (None, NAN, INF, -INF) else str(value) for value in values
    )


def _make_loan(rng: random.Random, loan_id: str) -> dict:
    seller = rng.choice(
        ["BIG BANK", rng.choice(EDGE_CASE_NAMES), f"LENDER {rng.randrange(80)}"]
    )
    ltv = rng.randrange(40, 100)
    loan = {
        LOAN_ID: loan_id,
        "credit_score": rng.randrange(560, 850),
        "first_payment_date": rng.choice(
            [200903, 200903, 200904, 200912, 201001, 201207]
        ),
        "first_time_homebuyer": rng.choice("YN9"),
        "maturity_date": rng.choice([203904, 202401, 99]),
        "mortgage_insurance_percent": 0,
        "number_of_units": rng.choice([1, 1, 1, 1, 2, 99]),
        "occupancy_status": rng.choice("PIS9"),
        "orig_combined_loan_to_value": ltv + rng.randrange(5),
        "dti_ratio": rng.choice([rng.randrange(10, 60)] * 9 + [999]),
        "original_unpaid_principal_balance": 10**10 + rng.randrange(500) * 1000,
        "original_ltv": ltv,
        "original_interest_rate": rng.choice([4.1, 4.5, 5.125, 6.0, NAN, INF]),
        "channel": rng.choice(["R", "r", "B ", "9"]),
        "product_type": "FRM",
        "property_type": rng.choice(["SF", "CO", "99", "9"]),
        "postal_code": "00900",
        "loan_purpose": rng.choice("PCN9"),
        "original_loan_term": 360,
        "number_of_borrowers": rng.choice([1, 2, 99]),
        "seller_name": seller,
        "servicer_name": rng.choice([seller, rng.choice(EDGE_CASE_NAMES)]),
        "super_conforming_flag": rng.choice(["Y", None, None]),
    }
    null_columns = [
        name for name in loan if name not in schemas.TIME_ORDER and rng.random() < 0.02
    ]
    return loan | dict.fromkeys(null_columns)


def _make_report(rng: random.Random, loan_id: str, age: int) -> dict:
    report = {
        LOAN_ID: loan_id,
        REPORTING_MONTH: (2009 + age // 12 + (age >= 36)) * 100 + age % 12 + 1,
        "current_actual_upb": rng.choice(
            [round(rng.uniform(1e5, 1.002e5), 2)] * 30 + [None]
        ),
        DELINQUENCY_STATUS: rng.choice(["0"] * 9 + ["1", "2", "XX", "R", "   "]),
        LOAN_AGE: rng.choice([age] * 50 + [None, -1]),
        REMAINING_MONTHS: rng.choice([360 - age] * 50 + [None, -age]),
        "current_interest_rate": 0.1,
        "loan_to_value": rng.choice([None, None, 80.0, 61.0, 999.0, NAN, INF, -INF]),
        "del_disaster": rng.choice([None] * 9 + [""]),
    }
    if rng.random() < 0.03:
        proceeds = round(rng.uniform(2e4, 2e5), 2)
        report |= {
            "zero_balance_code": rng.choice([1, 2, 15]),
            "zero_balance_effective_date": report[REPORTING_MONTH],
            "net_sales_proceeds": rng.choice([proceeds] * 4 + [None, NAN]),
            "legal_costs": rng.choice(
                [round(-proceeds / 40 - rng.uniform(0, 900), 2), None]
            ),
            "actual_loss": round(rng.gauss(0, 5e4), 2),
            "misc_expenses": -0.3,
        }
    elif rng.random() < 0.02:
        report["month_mod_cost"] = round(rng.uniform(20, 900), 2)
    return report


def _make_reports(rng: random.Random, loans: list[dict]) -> list[dict]:
    reports = []
    for loan in loans[1:-20]:
        has_long_history = (loan["dti_ratio"] or 99) < 13
        history = [
            _make_report(rng, loan[LOAN_ID], age)
            for age in range(63 if has_long_history else 3)
        ]
        risk = 1 / (1 + math.exp(((loan["credit_score"] or 700) - 650) / 30))
        if rng.random() < risk:
            statuses = [
                {DELINQUENCY_STATUS: status}
                for status in ("3", "RA", None, "00", " 0", "xx")
            ]
            rng.choice(history[-5:]).update(
                rng.choice([*statuses, {"zero_balance_code": 9}])
            )
        reports += history
    reports += rng.sample(reports, 200)
    reports += [
        _make_report(rng, loan[LOAN_ID], 0) | {DELINQUENCY_STATUS: "6"}
        for loan in loans[-5:]
    ]
    reports += [
        _make_report(rng, "l00001", 0)
        | {LOAN_AGE: 2**31 - 1, REMAINING_MONTHS: 5, "expenses": -1.5}
    ]
    return reports + [
        _make_report(rng, POOL_LOAN_ID, rng.randrange(3))
        for _ in range(len(reports) // 2)
    ]


def _make_updates(rng: random.Random, reports: list[dict]) -> list[dict]:
    unchanged = rng.sample(reports, 100)
    changed = [
        report | {DELINQUENCY_STATUS: rng.choice("03")}
        for report in rng.sample(reports, 150) * 2
    ]
    backdated = [
        report | {REPORTING_MONTH: 200812} for report in rng.sample(reports, 60)
    ]
    delinquent = [
        report | {DELINQUENCY_STATUS: "9"}
        for report in reports
        if report[LOAN_ID] == "L00002"
    ]
    rows = [
        *unchanged,
        *changed,
        *backdated,
        *delinquent,
        _make_report(rng, "UNKNOWN", 0),
    ]
    update_ids = rng.sample(range(len(rows)), len(rows))
    updates = [
        row
        | {
            "update_id": update_id,
            "received_at": datetime(2019, 7, 1, rng.randrange(3)),
        }
        for update_id, row in zip(update_ids, rows)
    ]
    return updates + rng.sample(updates, 50)


def _make_origination_lines(rng: random.Random, loans: list[dict]) -> list[dict]:
    restated = [loan | {"dti_ratio": 33} for loan in rng.sample(loans, 30)]
    return _lines(rng, loans + restated, schemas.ORIGINATION_FILE_SCHEMA.names)


def _lines(rng: random.Random, rows: list[dict], columns: list[str]) -> list[dict]:
    lines = [format_raw_line(row, columns) for row in rows]
    lines += [
        "",
        "|".join(columns),
        lines[0][:20],
        lines[1] + "|",
        lines[2] + lines[3],
        "|" * 31,
    ]
    for value in ["", *EDGE_CASE_NUMBERS]:
        columns_to_corrupt = rng.sample(
            [name for name in columns if name not in (LOAN_ID, REPORTING_MONTH)], 8
        ) + [LOAN_ID]
        lines += [
            format_raw_line(rng.choice(rows) | {name: value}, columns)
            for name in columns_to_corrupt
        ]
    file_names = [rng.choice(["q1.txt", "q 2/=%.txt"]) for _ in lines]
    return [
        {"line_id": line_id, "file_name": file_name, "raw_line": line}
        for line_id, (file_name, line) in enumerate(
            [*zip(file_names, lines), ("empty.txt", "")]
        )
    ]


def _make_new_loans(rng: random.Random) -> list[dict]:
    notes = [
        None,
        "",
        " \t",
        "one",
        "a\u00a0b c\r\nd",
        "e\u0301 \U0001f600",
        "word " * 3000,
    ]
    loans = []
    for i in range(300):
        received_at = datetime(2012, 1, 1, 9) + timedelta(
            rng.randrange(730), rng.choice([0, 54000])
        )
        unseen_values = {
            "seller_name": "NEW BANK",
            "channel": "?",
            "credit_score": 10**6,
        }
        loans.append(
            _make_loan(rng, f"N{i:05}")
            | (unseen_values if i % 10 == 0 else {})
            | {"received_at": rng.choice([received_at] * 20 + [None])}
            | {"underwriter_note": rng.choice(notes)}
        )
    return loans + rng.sample(loans, 20) + loans[:1] * 150


def _make_scores(rng: random.Random) -> list[dict]:
    models = {
        "smooth": lambda risk: risk,
        "coarse": lambda risk: round(risk, 1),
        "margin": lambda risk: 40 * (risk - 0.5),
        "crowded": lambda risk: 0.5 + risk * 1e-6,
    }
    rows = []
    for model_name, rescale in models.items():
        for i in range(900):
            risk = rng.random()
            score = rng.choice([rescale(risk)] * 40 + [None, NAN, INF])
            label = rng.choice([int(rng.random() < risk**2)] * 40 + [None, 2])
            rows.append(
                (f"S{i}", model_name, rng.choice(["train", "val"]), label, score)
            )
    rows += [("S0", "pilot", "val", 1, 0.2), ("S1", "pilot", "val", 1, 0.4)]
    rows += [("S2", "pilot", "test", 0, 0.3), ("S3", "pilot", "train", None, 0.3)]
    return [
        dict(zip(schemas.SCORED_LOANS_SCHEMA.names, row))
        for row in rows + rng.sample(rows, 99)
    ]


def _make_appraisals(rng: random.Random) -> list[dict]:
    header = "loan,value.usd,area,remarks,rooms,grade,unused,huge"
    records = [
        f'L{i},{rng.randrange(2**40)},{rng.uniform(-5, 300):.1f},"a, ""b""",3,{i},,1'
        for i in range(60)
    ]
    records += [
        "",
        "L1,5",
        '"L2","7","",x,2.5,4,"",9223372036854775808,surplus',
        "#3,,,,1,good",
    ]
    files = {"a.csv": [header, *records[:30]], "b.csv": [header, *records[25:]]}
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [
        dict(zip(schemas.NUMBERED_LINES_SCHEMA.names, (line_id, *line)))
        for line_id, line in enumerate(lines)
    ]
