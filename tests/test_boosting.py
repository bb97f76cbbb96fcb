"""Test gradient boosting against a brute-force reference and check how many Spark jobs it runs."""

import uuid

import numpy as np
import pytest

from tests.support import append_rows, make_trade
from valuewatch.errors import InvalidInputError
from valuewatch.functions.homes import FeatureColumns
from valuewatch.models import boosting
from valuewatch.models.trees import BoostedTrees, TreeSettings
from valuewatch.plans.end_to_end import end_to_end_run
from valuewatch.plans.modelling import training
from valuewatch.sources.tables import literal_table

FEATURES = FeatureColumns((), ("a", "b", "c"))


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def generate_properties(spark, n_rows=400):
    rng = np.random.default_rng(1)
    inputs = rng.integers([40, 12, 3], size=(n_rows, 3)).astype(float)
    prices = (
        inputs[:, 0] * inputs[:, 1] + 50 * inputs[:, 2] + rng.normal(500, 20, n_rows)
    )
    rows = np.column_stack([np.arange(n_rows), inputs, prices]).tolist()
    return (
        inputs,
        prices,
        literal_table(
            spark,
            rows,
            "id double, a double, b double, c double, sale_price_yen double",
        ),
    )


def predictions(model, df):
    return model.predict(df).orderBy("id").toArrow()["prediction_yen"].to_numpy()


def fit_reference_tree(inputs, residuals, depth):
    """Fit a tree by exhaustive split search, with at least four rows per leaf, and return each row's leaf value."""
    split_masks = [
        column <= value for column in inputs.T for value in np.unique(column)
    ]
    split_masks = [
        left for left in split_masks if depth and 4 <= left.sum() <= len(left) - 4
    ]
    leaf_values = np.full(len(residuals), residuals.mean())
    if split_masks:
        left = min(
            split_masks,
            key=lambda left: sum(
                residuals[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            leaf_values[mask] = fit_reference_tree(
                inputs[mask], residuals[mask], depth - 1
            )
    return leaf_values


def test_fit_runs_about_one_spark_job_per_depth_six_tree(spark):
    *_, df = generate_properties(spark)
    assert (
        30
        < count_jobs(spark, lambda: BoostedTrees.fit(df, FEATURES, TreeSettings(30)))
        < 90
    )


def test_sequentially_grown_trees_match_brute_force(spark, monkeypatch):
    for name, value in (
        ("MAX_UNFINISHED_WEIGHT", 0),
        ("MIN_TASK_ROWS", 150),
        ("TREES_PER_STORE", 2),
    ):
        monkeypatch.setattr(boosting, name, value)
    inputs, prices, df = generate_properties(spark)
    expected = fit_reference_tree(inputs, prices, 3)
    for _ in range(4):
        expected += 0.05 * fit_reference_tree(inputs, prices - expected, 3)
    model = BoostedTrees.fit(
        df, FEATURES, TreeSettings(5, max_depth=3, row_sample=1.0, feature_sample=1.0)
    )
    assert predictions(model, df) == pytest.approx(expected, rel=1e-9)


def test_leaves_fit_residuals_of_all_previous_trees_regardless_of_task_count(
    spark, monkeypatch
):
    inputs, residuals, df = generate_properties(spark)
    train_df = df.selectExpr("array(a, b, c) AS inputs", "sale_price_yen AS target")
    trees, thresholds = boosting.fit_boosted_trees(
        train_df, TreeSettings(9, row_sample=1.0)
    )
    bins = np.array(list(map(np.searchsorted, thresholds, inputs.T)))
    for tree, weight in zip(trees, [1.0] + [0.05] * 8, strict=True):
        leaves = tree.nodes(bins)
        means = np.array([residuals[leaves == leaf].mean() for leaf in leaves])
        assert len(tree.levels) == 6 and np.bincount(leaves)[leaves].min() >= 4
        assert tree.correction(bins) == pytest.approx(weight * means, abs=1e-8)
        residuals = residuals - weight * means
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 150)
    three_task_trees, _ = boosting.fit_boosted_trees(
        train_df, TreeSettings(9, row_sample=1.0)
    )
    assert [tree.levels for tree in three_task_trees] == [tree.levels for tree in trees]


def test_each_tree_samples_90_percent_even_when_rows_are_identical(spark):
    trees, _ = boosting.fit_boosted_trees(
        spark.range(10_000).selectExpr("array(1D) AS inputs", "5D AS target"),
        TreeSettings(3, 1),
    )
    counts = {tree.counts.sum() for tree in trees}
    assert len(counts) == 3 and all(8_850 < count < 9_150 for count in counts)


def test_rejects_null_target(spark):
    with pytest.raises(InvalidInputError):
        boosting.fit_boosted_trees(
            spark.range(2).selectExpr(
                "array(1D) AS inputs", "nullif(1D, id) AS target"
            ),
            TreeSettings(1),
        )


@pytest.mark.parametrize(
    "job", [training.train_and_promote, training.feature_importance, end_to_end_run]
)
def test_extra_boosting_rounds_do_not_run_a_spark_job_per_level(spark, data, job):
    overrides = [
        {"total_floor_area": str(30 + n), "trade_price": str(10**7 + n * 10**5)}
        for n in range(200)
    ]
    trades = [
        make_trade(n) | fields | {"period_raw": "20231" if n % 9 else "20244"}
        for n, fields in enumerate(overrides)
    ]
    data_dir = append_rows(data, trades=trades)
    short_run_jobs, long_run_jobs = (
        count_jobs(spark, lambda n=n: job(spark, data_dir, n_rounds=n)) for n in (2, 14)
    )
    assert long_run_jobs - short_run_jobs < 2 * 12


def test_short_fit_materializes_rows_once_and_leaves_nothing_cached(spark, monkeypatch):
    *_, df = generate_properties(spark)
    train_df = df.selectExpr("array(a, b, c) AS inputs", "sale_price_yen AS target")
    materialize, materialized = boosting._stored, []

    def materialize_spy(*args):
        materialized.append(materialize(*args))
        return materialized[-1]

    monkeypatch.setattr(boosting, "_stored", materialize_spy)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    trees, _ = boosting.fit_boosted_trees(train_df, TreeSettings(22))
    assert (
        len(materialized) == 1
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )
    monkeypatch.setattr(boosting, "TREES_PER_STORE", 15)
    refitted_trees, _ = boosting.fit_boosted_trees(train_df, TreeSettings(22))
    assert len(materialized) == 3 and [tree.levels for tree in refitted_trees] == [
        tree.levels for tree in trees
    ]
