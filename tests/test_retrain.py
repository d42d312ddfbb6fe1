"""Tests for retraining, which must replace the saved model atomically and only with a better one."""

import re

import pytest
from pyspark.sql.functions import col

from loanflow.features.dictionary import MAX_INLINE_BYTES
from loanflow.models.boosting import BoostingSettings
from loanflow.plans import retrain
from loanflow.plans.score import Scorer, score_new_loans
from loanflow.queries.splits import dataset
from loanflow.queries.tables import get_table_path
from loanflow.schemas import LENDER_COLUMNS, LOAN_ID
from loanflow.sources.storage import DataRoot
from tests.comparing import assert_same_rows

MINIMAL_SETTINGS = BoostingSettings(max_depth=2, n_rounds=1, colsample_bytree=1.0)


@pytest.fixture(scope="module")
def loans(spark, odd_book):
    return dataset(spark, odd_book)


@pytest.fixture(scope="module")
def shelf(spark, loans, tmp_path_factory):
    """Return a data root with a deliberately poor first model version, trained on flipped labels."""
    root = DataRoot(spark, str(tmp_path_factory.mktemp("versions")))
    retrain.fit_version(
        root, loans.withColumn("defaulted", 1 - col("defaulted")), MINIMAL_SETTINGS
    )
    return root


def test_continue_training_rejects_different_training_data(shelf, loans):
    with pytest.raises(ValueError, match="other train loans"):
        retrain.continue_training(shelf, loans.filter("credit_score > 600"))


def test_rollback_restores_previous_scores_and_reports_changes(root, loans, odd_book):
    new_loans_path = get_table_path(odd_book, "new_loans")
    scores_by_version = []
    for settings in (MINIMAL_SETTINGS, BoostingSettings(max_depth=3, n_rounds=2)):
        retrain.fit_version(root, loans, settings)
        scores_by_version.append(score_new_loans(root, new_loans_path).collect())
    changes = retrain.roll_back(root, new_loans_path)
    expected = [
        (*latest, previous.score, previous.score - latest.score)
        for previous, latest in zip(*map(sorted, scores_by_version), strict=True)
    ]
    assert_same_rows(changes, expected)
    assert not changes.filter("score_change != 0").isEmpty()
    assert_same_rows(score_new_loans(root, new_loans_path), scores_by_version[0])
    with pytest.raises(ValueError, match="no earlier version"):
        retrain.roll_back(root, new_loans_path)


def test_scoring_codegen_stays_within_jit_method_size_limit(
    shelf, loans, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    scorer = Scorer.load(shelf)
    scorer.preparation.dictionary.n_bytes |= dict.fromkeys(
        LENDER_COLUMNS, MAX_INLINE_BYTES + 1
    )
    scorer.with_scores(loans).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000
