"""Train/validation/test splits and cross-validation folds for loans.

Every split is exact in size, deterministic, and independent of row order. Inputs are read several
times, as in `loanflow.operators.ranking`, so they should be stored or materialized tables.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    expr,
    lit,
    row_number,
    to_date,
    when,
    xxhash64,
)

from loanflow.frames import materialize_columns
from loanflow.operators.labels import attach_labels
from loanflow.operators.ranking import (
    SortOrder,
    build_rank_predicates,
    with_group_rank,
    with_rank,
)
from loanflow.schemas import (
    DEFAULTED,
    SPLIT_FLAG,
    LOAN_ID,
    MODEL_COLUMNS,
    TEST,
    TIME_ORDER,
    TRAIN,
    VAL,
)
from loanflow.session import run_concurrently

SEED = 42
FOLD = "fold_no"

TRAIN_VAL = {TRAIN: 0.9, VAL: 0.1}
TRAIN_TEST = {TRAIN: 0.8, TEST: 0.2}
TRAIN_TEST_VAL = {TRAIN: 0.8, TEST: 0.1, VAL: 0.1}


@dataclass(frozen=True)
class DatasetSplit:
    """Split configuration for the modelling table.

    The latest ``test_size`` loans are held out, capped at ``max_test_share`` of all loans. The
    earliest ``train_share`` of the remaining labelled loans go to train, the rest to validation.
    """

    test_size: int = 1000
    max_test_share: float = 0.1
    train_share: float = 0.9
    require_progress: bool = True


@dataclass(frozen=True)
class OutOfTimePeriods:
    """Date ranges for an out-of-time split, counted back from ``as_of``.

    Labels take ``ageing_days`` to mature, so that many days are excluded before ``as_of`` and
    again before the validation period. The first ``warm_up_days`` of the data lack history.
    """

    as_of: date
    ageing_days: int = 70
    validation_days: int = 120
    warm_up_days: int = 180

    @property
    def validation_end(self) -> date:
        """Exclusive end of the validation period: the first day with immature labels."""
        return self.as_of - timedelta(self.ageing_days)

    @property
    def validation_start(self) -> date:
        """Inclusive start of the validation period."""
        return self.validation_end - timedelta(self.validation_days)

    @property
    def development_end(self) -> date:
        """Exclusive end of the development (train and test) period."""
        return self.validation_start - timedelta(self.ageing_days)


def ordered_split(
    df: DataFrame,
    shares: Mapping[str, float],
    order: SortOrder = TIME_ORDER,
    rank_error: float = 0.0,
) -> DataFrame:
    """Add a ``flag`` column assigning rows, sorted by ``order``, to the splits in ``shares``.

    Splits are consecutive, with boundaries rounded down. A nonzero ``rank_error`` lets each
    boundary be off by that fraction of the rows, which saves a pass.
    """
    n_rows = df.count()
    predicates = build_rank_predicates(
        df, order, _split_boundary_ranks(shares, n_rows), n_rows, rank_error
    )
    return df.withColumn(SPLIT_FLAG, _case_when(predicates, list(shares)))


def ranked_split(
    df: DataFrame, shares: Mapping[str, float], order: SortOrder = TIME_ORDER
) -> DataFrame:
    """Split like `ordered_split`, also adding ``time_rank`` and ``rank_fraction`` columns."""
    n_rows = df.count()
    rank = col("time_rank")
    predicates = [
        rank <= boundary for boundary in _split_boundary_ranks(shares, n_rows)
    ]
    return with_rank(df, order, "time_rank", n_rows).withColumns(
        {
            "rank_fraction": rank / n_rows,
            SPLIT_FLAG: _case_when(predicates, list(shares)),
        }
    )


def random_split(
    df: DataFrame, shares: Mapping[str, float], seed: int = SEED, key: str = LOAN_ID
) -> DataFrame:
    """Apply `ordered_split` in a random order that depends only on the seed and a unique key."""
    return ordered_split(df, shares, _random_order(key, seed))


def latest_rows(df: DataFrame, n_rows: int, order: SortOrder = TIME_ORDER) -> DataFrame:
    """Return the last ``n_rows`` rows using a top-k scan, with ``recency_rank`` 1 as the latest."""
    descending_order = [desc(sort_key) for sort_key in order]
    latest_df = df.orderBy(*descending_order).limit(n_rows)
    return latest_df.withColumn(
        "recency_rank", row_number().over(Window.orderBy(*descending_order))
    )


def build_modelling_table(
    loans: DataFrame, labels: DataFrame, split: DatasetSplit = DatasetSplit()
) -> DataFrame:
    """Return the labelled loans with their modelling columns and split ``flag``.

    The holdout is selected before labels are joined, so test set assignment never depends on
    the monthly reports. Unlabelled loans are dropped from the holdout, reducing its size.
    """

    def build_development_predicate() -> Column:
        n_loans = loans.count()
        n_test = min(
            split.test_size, math.floor(n_loans * _to_fraction(split.max_test_share))
        )
        return build_rank_predicates(loans, TIME_ORDER, [n_loans - n_test], n_loans)[0]

    joined_df = attach_labels(
        loans.selectExpr(*MODEL_COLUMNS), labels, split.require_progress
    )
    is_development, labelled_df = run_concurrently(
        loans.sparkSession,
        [build_development_predicate, partial(materialize_columns, joined_df)],
    )
    development_df = labelled_df.filter(is_development)
    n_development = development_df.count()
    n_train = math.floor(n_development * _to_fraction(split.train_share))
    (is_train,) = build_rank_predicates(
        development_df, TIME_ORDER, [n_train], n_development
    )
    split_flag = _case_when([~is_development, is_train], [TEST, TRAIN, VAL])
    return labelled_df.withColumn(SPLIT_FLAG, split_flag)


def out_of_time_split(
    df: DataFrame,
    timestamp_col: str,
    periods: OutOfTimePeriods,
    filters: Sequence[Column | str] = (),
    train_share: float = 0.8,
    key: str = LOAN_ID,
) -> DataFrame:
    """Split the development period by time into train and test; flag a later one as validation.

    ``filters`` are applied first. The train size is rounded to the nearest row. Rows outside
    both periods, or with a null timestamp, are dropped.
    """
    for condition in filters:
        df = df.filter(condition)
    event_date = to_date(timestamp_col)
    (min_date,) = df.agg(F.min(event_date)).first()
    start_date = date_add(lit(min_date).cast("date"), periods.warm_up_days)
    development_df = df.filter(
        (event_date >= start_date) & (event_date < periods.development_end)
    )
    validation_df = df.filter(
        (event_date >= periods.validation_start) & (event_date < periods.validation_end)
    )
    n_rows = development_df.count()
    predicates = build_rank_predicates(
        development_df,
        [timestamp_col, key],
        [round(n_rows * _to_fraction(train_share))],
        n_rows,
    )
    return development_df.withColumn(
        SPLIT_FLAG, _case_when(predicates, [TRAIN, TEST])
    ).unionByName(validation_df.withColumn(SPLIT_FLAG, lit(VAL)))


def stratified_folds(
    df: DataFrame,
    n_folds: int = 5,
    seed: int = SEED,
    label: str = DEFAULTED,
    key: str = LOAN_ID,
) -> DataFrame:
    """Add a random 0-based ``fold_no``. Within each class, fold sizes differ by at most one."""
    ranked_df = with_group_rank(df, _random_order(key, seed), [label], FOLD)
    return ranked_df.withColumn(FOLD, expr(f"int(({FOLD} - 1) % {n_folds})"))


def time_ordered_folds(
    df: DataFrame, n_folds: int, order: SortOrder = TIME_ORDER
) -> DataFrame:
    """Add ``fold_no`` as ``n_folds * r // n``, where ``r`` is the 0-based rank among ``n`` rows."""
    n_rows = df.count()
    boundaries = [
        math.ceil(Fraction(fold * n_rows, n_folds)) for fold in range(1, n_folds)
    ]
    predicates = build_rank_predicates(df, order, boundaries, n_rows)
    return df.withColumn(FOLD, _case_when(predicates, range(n_folds)))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col(SPLIT_FLAG) == split_name)


def split_sizes(df: DataFrame) -> DataFrame:
    """Return the loan count (``n_loans``) for each split ``flag``."""
    return df.groupBy(SPLIT_FLAG).agg(count("*").alias("n_loans"))


def _to_fraction(share: float) -> Fraction:
    """Convert a share to a Fraction to avoid float error: 0.29 of 100 rows is 29, not 28.999."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {share}")
    return Fraction(share).limit_denominator(10**9)


def _split_boundary_ranks(shares: Mapping[str, float], n_rows: int) -> list[int]:
    *cumulative_shares, total = accumulate(
        _to_fraction(share) for share in shares.values()
    )
    if total != 1:
        raise ValueError(f"shares must add up to 1, got {dict(shares)}")
    return [math.floor(n_rows * share) for share in cumulative_shares]


def _case_when(conditions: Sequence[Column], values: Sequence) -> Column:
    """Return the value for the first true condition, defaulting to the last value."""
    branches = [when(condition, value) for condition, value in zip(conditions, values)]
    return coalesce(*branches, lit(values[-1]))


def _random_order(key: str, seed: int) -> SortOrder:
    return [xxhash64(lit(seed), key), key]
