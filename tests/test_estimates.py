"""Test that approximate percentiles stay within their error bounds of the exact values."""

import math
import random

import pytest

from tests.support import append_rows, at, prediction, records, run_sql
from valuewatch.plans.common_sql import LOG
from valuewatch.plans.monitoring import distributions


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a multi-file prediction log whose single group far exceeds the quantile sketch's capacity."""
    base_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(2)
    for part in range(8):
        values = [rng.lognormvariate(part / 4, 1) for _ in range(15_000)]
        log = [
            prediction(at(), external_id=str(x), latency_ms=x, prediction_yen=x)
            for x in values
        ]
        append_rows(base_dir, prediction_log=log)
    return str(base_dir)


@pytest.fixture(params=["medium_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_first_two_columns(result):
    return {tuple(row.values())[:2]: row for row in records(result)}


def assert_ranks_are_close(estimated, exact, quantiles, max_col):
    estimated = index_by_first_two_columns(estimated)
    exact = index_by_first_two_columns(exact)
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        values = sorted(exact[key]["observed"])
        n = len(values)
        assert (row["n"], row[max_col]) == (n, values[-1])
        assert [row[name] for name in quantiles] == sorted(
            row[name] for name in quantiles
        )
        for name, quantile in quantiles.items():
            min_rank = max(math.floor((quantile - 0.001) * n), 1)
            max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_latency_percentiles(spark, data_dir):
    exact_sql = f"""
        WITH {LOG} SELECT period, coalesce(model_tag, 'unknown'), list(latency_ms) AS observed
        FROM (SELECT *, unnest(['All', event_date::VARCHAR]) AS period FROM log)
        WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    estimated = distributions.approx_latency_percentiles(spark, data_dir)
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    assert_ranks_are_close(estimated, run_sql(data_dir, exact_sql), quantiles, "max_ms")


def test_ward_price_spread(spark, data_dir):
    exact_sql = f"""
        WITH {LOG} SELECT city_ward, property_type, list(prediction_yen) AS observed
        FROM log WHERE city_ward || property_type || prediction_yen IS NOT NULL GROUP BY ALL"""
    estimated = distributions.approx_ward_price_spread(spark, data_dir)
    quantiles = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
    assert_ranks_are_close(
        estimated, run_sql(data_dir, exact_sql), quantiles, "max_price"
    )
