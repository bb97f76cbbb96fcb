"""Table-driven tests for the column expressions."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import records
from valuewatch.functions import histograms, homes, labels, numbers, times
from valuewatch.sources.tables import literal_table


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input to its expected output."""

    def assert_outputs(expression, input_types, cases):
        inputs = [args if isinstance(args, tuple) else (args,) for args in cases]
        df = literal_table(
            spark,
            inputs,
            ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types.split())),
        )
        outputs = records(
            df.select(expression(*map(F.col, df.columns)).alias("result"))
        )
        assert dict(zip(cases, (row["result"] for row in outputs))) == cases

    return assert_outputs


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=UTC)


def test_parse_number(check):
    valid = {"12": 12, " -1.5 ": -1.5, "+3.": 3, ".5": 0.5, "2E3": 2000, "1e-2": 0.01}
    invalid = [
        None,
        "",
        "1,200",
        "35d",
        "2F",
        "60%",
        "１２",
        "NaN",
        "inf",
        "1e999",
        "0x1p3",
        "1\n",
        "\t1",
        ".",
        "1e",
    ]
    check(numbers.parse_number, "string", valid | dict.fromkeys(invalid))


def test_finite(check):
    check(
        numbers.finite,
        "double",
        {1.5: 1.5, math.inf: None, -math.inf: None, math.nan: None, None: None},
    )


def test_period_date(check):
    valid = {
        "2023年第3四半期": date(2023, 8, 15),
        "20244.0": date(2024, 11, 15),
        "FY2022 Q1": date(2022, 2, 15),
    }
    check(
        homes.period_date,
        "string",
        valid | dict.fromkeys([None, "平成30年", "2023", "2023年第３四半期", "19991"]),
    )


def test_age_buckets_include_their_upper_bound(check):
    cases = {
        -1: None,
        -0.5: "0-5",
        5: "0-5",
        5.1: "5-10",
        10: "5-10",
        20: "10-20",
        999: "20+",
        1000: None,
        None: None,
    }
    check(homes.age_bucket, "double", cases)


def test_building_age(check):
    trade_date = date(2020, 2, 15)
    cases = {
        (trade_date, 2020): 0,
        (trade_date, 1990): 30,
        (trade_date, 2021): None,
        (None, 1990): None,
    }
    check(homes.building_age, "date double", cases)


def test_property_type_rules_apply_in_order(check):
    cases = {
        ("宅地(土地と建物)", 100, 80): 1,
        ("Island condo", None, 80): 1,
        ("CONDO", 100, None): 2,
        ("戸建", 9.9, 80): 2,
        (None, None, 80): 2,
        ("戸建", 10, 80): 3,
        ("", 100, 80): 4,
        (None, 100, None): 5,
        (None, 100, 0): 6,
        (None, None, None): 6,
    }
    check(homes.property_type_rule, "string double double", cases)


def test_structure_normalization(check):
    common_cases = {
        "RC、木造": "RC",
        "W": "木造",
        "軽量鉄骨造": "鉄骨",
        "ＲＣ": "ＲＣ",
        "rc": "rc",
        "": None,
        None: None,
    }
    steel_reinforced_labels = ["SRC", "鉄骨鉄筋コンクリート"]
    check(
        homes.unified_structure,
        "string",
        common_cases | dict.fromkeys(steel_reinforced_labels, "RC"),
    )
    check(
        lambda label: homes.unified_structure(label, strict=True),
        "string",
        common_cases | dict.fromkeys(steel_reinforced_labels, "SRC"),
    )


def test_effective_area(check):
    cases = {
        ("マンション", 100, 3): 10,
        ("マンション", 100, None): None,
        ("戸建て", 100, 80): 100,
        ("土地", -4, None): 10,
    }
    check(homes.effective_area, "string double double", cases)


def test_proxy_prices(check):
    check(
        homes.proxy_price,
        "double double",
        {(1.5, 20): 3e8, (None, None): 5e8, (1e300, 1e300): None},
    )
    check(
        lambda index: homes.proxy_price(index, None), "double", {0.5: 25e6, None: 50e6}
    )


def test_classify_severity(check):
    thresholds = labels.Thresholds(warn=0.1, alert=0.25)
    cases = {None: "OK", 0.09: "OK", 0.1: "WARN", 0.25: "ALERT"}
    check(
        lambda x: labels.classify_severity(x, thresholds, inclusive=True),
        "double",
        cases,
    )
    check(
        lambda x: labels.classify_severity(x, thresholds, inclusive=False),
        "double",
        {0.1: "OK", 0.25: "WARN", 0.26: "ALERT"},
    )


def test_dates_are_utc(check):
    cases = {
        utc_datetime(2025, 3, 1, 23, 59, 59, 999999): date(2025, 3, 1),
        utc_datetime(1969, 12, 31, 23): date(1969, 12, 31),
    }
    check(times.utc_date, "timestamp", cases)


def test_adding_months_keeps_the_time_and_clamps_the_day(check):
    cases = {
        utc_datetime(2023, 8, 31, 22): utc_datetime(2024, 2, 29, 22),
        utc_datetime(2025, 2, 28, 20): utc_datetime(2025, 8, 28, 20),
    }
    check(lambda ts: times.add_utc_months(ts, 6), "timestamp", cases)


def test_timestamp_parsers_accept_only_valid_timestamps(check):
    valid = {
        "2025-03-01T10:00:00": utc_datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.25Z": utc_datetime(2025, 3, 1, 10, 0, 0, 250000),
    }
    invalid = [
        None,
        "",
        "2025-02-30T00:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T10:00:60",
    ]
    invalid += ["2025-03-01T10:00:00+09:00"]
    check(times.parse_log_time, "string", valid | dict.fromkeys(invalid))
    compact_cases = {
        "20250309T041500Z": utc_datetime(2025, 3, 9, 4, 15),
        "20251309T041500Z": None,
        "2025": None,
    }
    check(times.parse_stamp, "string", compact_cases)


def test_bin_number_matches_numpy_at_bin_edges(check):
    edges = histograms.bin_edges(0.1, 7.3, 20)
    values = [*edges, *np.nextafter(edges[1:], -np.inf).tolist()]
    cases = {
        value: int(np.histogram([value], edges)[0].argmax()) + 1 for value in values
    }
    check(
        lambda value: histograms.bin_number(value, F.lit(edges)),
        "double",
        cases | dict.fromkeys([None, 0.09, 7.31]),
    )


def test_bin_number_skips_zero_width_bins_caused_by_rounding(check):
    edges = F.lit([0.3, 0.3, 0.3, 0.1 + 0.2, 0.1 + 0.2])
    check(
        lambda value: histograms.bin_number(value, edges),
        "double",
        {0.3: 3, 0.1 + 0.2: 4},
    )


def test_bin_number_matches_linear_search_at_any_scale(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(400):
        low = rng.choice([-1, 0, 1]) * 10.0 ** rng.uniform(-320, 300)
        high = low + (abs(low) or 10.0 ** rng.uniform(-320, 300)) * 10.0 ** rng.uniform(
            -17, 2
        )
        edges = histograms.bin_edges(low, high, 20)
        values = np.clip(
            [*edges, *np.nextafter(edges, -np.inf), *np.nextafter(edges, np.inf)],
            edges[0],
            edges[-1],
        )
        rows += [
            (value, edges, min(sum(edge <= value for edge in edges), 20))
            for value in values
        ]
    df = literal_table(spark, rows, "value double, edges array<double>, expected int")
    assert df.where(
        ~histograms.bin_number(F.col("value"), F.col("edges")).eqNullSafe(
            F.col("expected")
        )
    ).isEmpty()


def test_bin_edges_handle_equal_and_null_bounds(check):
    cases = {(5, 5): [4.5, 5, 5.5], (None, None): [0, 0.5, 1], (2, 6): [2, 4, 6]}
    assert {bounds: histograms.bin_edges(*bounds, 2) for bounds in cases} == cases
    check(
        lambda low, high: histograms.bin_edge_array(low, high, 2),
        "double double",
        cases,
    )


def test_bucket_quantiles(check):
    def estimate_median(total, *cumulative_counts):
        return histograms.bucket_quantile(
            0.5, total, F.array(*cumulative_counts), [10.0, 20.0]
        )

    check(
        estimate_median,
        "long long long",
        {(4, 4, 4): 5, (4, 2, 4): 10, (4, 0, 4): 15, (4, 0, 1): 20},
    )
