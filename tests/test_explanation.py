from collections import defaultdict
from statistics import fmean

import pytest

from loanflow.models.binning import FEATURES_COL
from loanflow.models.boosting import BoostingSettings, fit_default_model
from loanflow.models.explanation import explain
from loanflow.models.saved_trees import read_node_table
from loanflow.models.training_set import TrainingSet
from loanflow.schemas import LOAN_ID
from tests.comparing import assert_same_rows, get_physical_plan
from tests.planted import FEATURES, make_synthetic_loans

BOOSTING_SETTINGS = BoostingSettings(
    max_depth=4, min_child_weight=3, subsample=0.7, n_rounds=3
)


@pytest.fixture(scope="module")
def loans(spark):
    return make_synthetic_loans(spark)


def trace_decision_path(nodes, tree_id, vector):
    path = [nodes[tree_id, 0]]
    while path[-1].leftChild >= 0:
        feature_index, (threshold,), _ = path[-1].split
        child_id = (
            path[-1].leftChild
            if vector[feature_index] <= threshold
            else path[-1].rightChild
        )
        path.append(nodes[tree_id, child_id])
    return path


def test_contributions_match_reference_tree_traversal(spark, loans, root):
    train = loans.filter("is_train")
    model = fit_default_model(TrainingSet.of(train, FEATURES), BOOSTING_SETTINGS)
    node_rows = read_node_table(spark, root.save("trees", model.trees)).collect()
    nodes = {(node.treeID, node.id): node for node in node_rows}
    weights = model.trees.treeWeights
    rows = model.bins.transform(loans).collect()
    paths = [
        [trace_decision_path(nodes, tree_id, row[FEATURES_COL]) for tree_id in range(3)]
        for row in rows
    ]

    def leaf_log_odds(path):
        return 2 * weights[path[-1].treeID] * path[-1].prediction

    log_odds_by_node = defaultdict(list)
    for path in (
        path
        for row, row_paths in zip(rows, paths)
        if row.is_train
        for path in row_paths
    ):
        for node in path:
            log_odds_by_node[node[:2]].append(leaf_log_odds(path))
    node_means = {
        node_key: fmean(values) for node_key, values in log_odds_by_node.items()
    }
    base_value = fmean(
        sum(map(leaf_log_odds, row_paths))
        for row, row_paths in zip(rows, paths)
        if row.is_train
    )

    expected = []
    for row, row_paths in zip(rows, paths):
        contributions = dict.fromkeys(FEATURES, 0.0)
        for parent, child in (
            edge for path in row_paths for edge in zip(path, path[1:])
        ):
            contributions[FEATURES[parent.split.featureIndex]] += (
                node_means[child[:2]] - node_means[parent[:2]]
            )
        ranked_features = sorted(
            contributions, key=lambda name: (-contributions[name], name)
        )
        log_odds = sum(map(leaf_log_odds, row_paths))
        expected += [
            (row[LOAN_ID], name, log_odds, base_value, contributions[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ]
    explanations = explain(model, loans, train, [LOAN_ID])
    assert "Exchange" not in get_physical_plan(explanations)
    assert_same_rows(explanations, expected)


def test_model_without_splits_ranks_unused_features_by_name(loans):
    no_split_settings = BoostingSettings(
        min_child_weight=1000, gamma=10_000, n_rounds=2
    )
    model = fit_default_model(TrainingSet.of(loans, FEATURES), no_split_settings)
    explanations = explain(model, loans, loans, [])
    assert_same_rows(
        explanations.select("feature_name", "contribution", "reason_rank").distinct(),
        [("flat", 0.0, 1), ("noise", 0.0, 2), ("risk", 0.0, 3)],
    )
    assert explain(model, loans.limit(0), loans, []).isEmpty()
