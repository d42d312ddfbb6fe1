"""Schemas, column groups and codes for the single-family mortgage tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAN_ID = "loan_sequence_number"
FIRST_PAYMENT = "first_payment_date"
CREDIT_SCORE = "credit_score"
REPORTING_MONTH = "monthly_reporting_period"
DELINQUENCY_STATUS = "current_loan_delinquency_status"
ZERO_BALANCE_CODE = "zero_balance_code"
LOAN_AGE = "loan_age"
REMAINING_MONTHS = "remaining_months_to_maturity"

DEFAULTED = "defaulted"
PROGRESS = "undefaulted_progress"
HAS_PROGRESS = "has_progress"
SPLIT_FLAG = "flag"
SCORE = "score"

TRAIN, VAL, TEST = "train", "val", "test"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The named fields of an origination file, in file order. Six unnamed fields follow them.
ORIGINATION_FILE_SCHEMA = _build_schema(
    credit_score=_LONG,
    first_payment_date=_INT,
    first_time_homebuyer=_TEXT,
    maturity_date=_INT,
    metropolitan_division=_INT,
    mortgage_insurance_percent=_INT,
    number_of_units=_LONG,
    occupancy_status=_TEXT,
    orig_combined_loan_to_value=_LONG,
    dti_ratio=_LONG,
    original_unpaid_principal_balance=_LONG,
    original_ltv=_LONG,
    original_interest_rate=_DOUBLE,
    channel=_TEXT,
    prepayment_penalty_mortgage=_TEXT,
    product_type=_TEXT,
    property_state=_TEXT,
    property_type=_TEXT,
    postal_code=_TEXT,
    loan_sequence_number=_TEXT,
    loan_purpose=_TEXT,
    original_loan_term=_INT,
    number_of_borrowers=_LONG,
    seller_name=_TEXT,
    servicer_name=_TEXT,
    super_conforming_flag=_TEXT,
)

# The fields of a monthly performance file, in file order.
PERFORMANCE_SCHEMA = _build_schema(
    loan_sequence_number=_TEXT,
    monthly_reporting_period=_INT,
    current_actual_upb=_DOUBLE,
    current_loan_delinquency_status=_TEXT,
    loan_age=_INT,
    remaining_months_to_maturity=_INT,
    repurchase_flag=_TEXT,
    modification_flag=_TEXT,
    zero_balance_code=_INT,
    zero_balance_effective_date=_INT,
    current_interest_rate=_DOUBLE,
    current_deferred_upb=_DOUBLE,
    due_date_last_installment=_INT,
    insurance_recoveries=_DOUBLE,
    net_sales_proceeds=_DOUBLE,
    non_insurance_recoveries=_DOUBLE,
    expenses=_DOUBLE,
    legal_costs=_DOUBLE,
    maintenance_costs=_DOUBLE,
    taxes_and_insurance=_DOUBLE,
    misc_expenses=_DOUBLE,
    actual_loss=_DOUBLE,
    modification_cost=_DOUBLE,
    step_modification_flag=_TEXT,
    deferred_payment_modification=_TEXT,
    loan_to_value=_DOUBLE,
    zero_balance_removal_upb=_DOUBLE,
    delinquent_accrued_interest=_DOUBLE,
    del_disaster=_TEXT,
    borrower_assistance=_TEXT,
    month_mod_cost=_DOUBLE,
    interest_bearing=_DOUBLE,
)

NUMERIC_FEATURES = (
    "credit_score",
    "number_of_units",
    "orig_combined_loan_to_value",
    "dti_ratio",
    "original_unpaid_principal_balance",
    "original_ltv",
    "number_of_borrowers",
)

CATEGORICAL_FEATURES = (
    "first_time_homebuyer",
    "occupancy_status",
    "channel",
    "prepayment_penalty_mortgage",
    "product_type",
    "property_type",
    "loan_purpose",
    "seller_name",
    "servicer_name",
    "super_conforming_flag",
)

LENDER_COLUMNS = ("seller_name", "servicer_name")

# ID, split and label columns, which must be excluded from features to prevent leakage.
NON_FEATURE_COLUMNS = (LOAN_ID, SPLIT_FLAG, DEFAULTED, PROGRESS)

# Sentinel values that mean "not available", by column.
MISSING_CODES = {
    "credit_score": 9999,
    "number_of_units": 99,
    "orig_combined_loan_to_value": 999,
    "dti_ratio": 999,
    "original_ltv": 999,
    "number_of_borrowers": 99,
    "first_time_homebuyer": "9",
    "occupancy_status": "9",
    "channel": "9",
    "property_type": "99",
    "loan_purpose": "9",
}

# Non-default delinquency statuses. Any other status, including null, counts as a default.
PERFORMING_STATUSES = ("XX", "0", "1", "2", "R", "   ")

# Zero-balance codes that count as a default: short sale, repurchase, REO disposition.
DEFAULT_ZERO_BALANCE_CODES = (3, 6, 9)

# Amounts reported for distressed loans.
LOSS_COLUMNS = (
    "insurance_recoveries",
    "net_sales_proceeds",
    "non_insurance_recoveries",
    "legal_costs",
    "maintenance_costs",
    "taxes_and_insurance",
    "misc_expenses",
    "actual_loss",
    "modification_cost",
    "zero_balance_removal_upb",
    "delinquent_accrued_interest",
    "month_mod_cost",
)

# Columns where any non-null value indicates a loan lifecycle event.
MARKER_COLUMNS = (
    "repurchase_flag",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "due_date_last_installment",
    "step_modification_flag",
    "deferred_payment_modification",
    "loan_to_value",
    "del_disaster",
    "borrower_assistance",
)

# Performance columns that hold a YYYYMM integer.
MONTH_COLUMNS = (
    REPORTING_MONTH,
    "zero_balance_effective_date",
    "due_date_last_installment",
)

# Chronological sort key for loans, with the loan ID as a tiebreaker.
TIME_ORDER = (FIRST_PAYMENT, LOAN_ID)

# Chronological sort key for a loan's reports. Ties on all five columns produce the same labels.
REPORT_ORDER = (
    REPORTING_MONTH,
    LOAN_AGE,
    REMAINING_MONTHS,
    DELINQUENCY_STATUS,
    ZERO_BALANCE_CODE,
)

ORIGINATION_SCHEMA = StructType(
    [
        ORIGINATION_FILE_SCHEMA[LOAN_ID],
        *(field for field in ORIGINATION_FILE_SCHEMA if field.name != LOAN_ID),
    ]
)

# Origination columns used for modelling. The rest are only used for profiling.
MODEL_COLUMNS = tuple(
    name
    for name in ORIGINATION_SCHEMA.names
    if name in (*TIME_ORDER, *NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
)

MODEL_INPUT_SCHEMA = StructType([ORIGINATION_SCHEMA[name] for name in MODEL_COLUMNS])

# Each update is a full replacement report, plus an update ID and a received timestamp.
PERFORMANCE_UPDATES_SCHEMA = StructType(
    [
        *_build_schema(update_id=_LONG, received_at=TimestampNTZType()),
        *PERFORMANCE_SCHEMA,
    ]
)

# Raw files archived as a table, one row per line.
LINES_SCHEMA = _build_schema(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT)
NUMBERED_LINES_SCHEMA = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_LONG, raw_line=_TEXT
)

NEW_LOANS_SCHEMA = StructType(
    [
        *MODEL_INPUT_SCHEMA,
        *_build_schema(received_at=TimestampNTZType(), underwriter_note=_TEXT),
    ]
)

SCORED_LOANS_SCHEMA = _build_schema(
    loan_sequence_number=_TEXT,
    model_name=_TEXT,
    flag=_TEXT,
    defaulted=_INT,
    score=_DOUBLE,
)
