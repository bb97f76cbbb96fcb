"""Test that per-branch Shapley value lookups match per-leaf lookups."""

import numpy as np
import pytest

from tests.test_boosting import FEATURES, generate_properties
from valuewatch.models import explanation
from valuewatch.models.trees import BoostedTrees, TreeSettings


def test_branch_contributions_match_leaf_contributions_with_fewer_lookups(
    spark, monkeypatch
):
    *_, df = generate_properties(spark, 2000)
    model = BoostedTrees.fit(df, FEATURES, TreeSettings(3))

    def compute_contributions():
        tables = [
            explanation._build_tree_tables(root, 3)
            for root in explanation._load_tree_roots(spark, model)
        ]
        contributions_df = (
            explanation.explain(model, df)
            .orderBy("id")
            .select("contributions.*", "base_yen", "prediction_yen")
        )
        return sum(len(tree_tables.by_branch) for tree_tables in tables), np.array(
            contributions_df.collect()
        )

    n_branches, by_branch = compute_contributions()
    monkeypatch.setattr(explanation, "BRANCH_TESTS", 0)
    n_leaves, by_leaf = compute_contributions()
    assert (
        n_leaves == (model.ensemble.totalNumNodes + 3) / 2
        and n_branches <= n_leaves / 2.5
    )
    assert by_branch == pytest.approx(by_leaf, abs=1e-9)
    assert by_branch[:, :-1].sum(axis=1) == pytest.approx(by_branch[:, -1], rel=1e-9)
