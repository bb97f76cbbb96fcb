"""DuckDB SQL equivalents of the `drift` jobs.

Each comparison takes a baseline query and a recent query that return feature rows. Both have a `scope` column, the
join key that matches recent rows to their baseline. The recent query also has a `period` column to group scores by.
"""

from valuewatch.plans.common_sql import AGE_BUCKET, IS_TOKYO, LOG
from valuewatch.plans.trades.preparation_sql import TRADES_CTE

_NUMERIC_FEATURES = (
    "effective_area_m2, building_age_years, coverage_ratio, floor_area_ratio"
)
_CATEGORICAL_FEATURES = "prefecture, city_ward, property_type, building_structure"


def drift_ctes(
    baseline_sql: str,
    recent_sql: str,
    numerics: str = _NUMERIC_FEATURES,
    categories: str = _CATEGORICAL_FEATURES,
) -> str:
    """Build CTEs comparing the two queries by period: `shares` has one row per bucket and `scores` one per feature."""
    return f"""
sides AS (SELECT 'baseline' AS side, * FROM ({baseline_sql}) UNION ALL BY NAME SELECT 'recent' AS side, * FROM ({recent_sql})),
numbers AS (SELECT side, scope, period, feature, x FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({numerics}))),
texts AS (
    SELECT side, scope, period, feature, bucket
    FROM sides UNPIVOT INCLUDE NULLS (bucket FOR feature IN ({categories}))),
spans AS (
    SELECT scope, feature, if(min(x) = max(x), 0.5, 0)::DOUBLE AS margin,
           coalesce(min(x) - margin, 0) AS lo, coalesce(max(x) + margin, 1) AS hi
    FROM numbers WHERE side = 'baseline' GROUP BY scope, feature),
bins AS (
    SELECT scope, feature, bin::VARCHAR AS bucket, lo + ((bin - 1) * (hi - lo)) / 20 AS lower_edge,
           if(bin = 20, hi, lo + (bin * (hi - lo)) / 20) AS upper_edge
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM spans)),
counts AS (
    SELECT side, n.scope, period, n.feature, 'numeric' AS feature_type, bucket, count(x) AS n
    FROM numbers n LEFT JOIN bins b ON n.scope = b.scope AND n.feature = b.feature
        AND x >= lower_edge AND (x < upper_edge OR (bucket = '20' AND x = upper_edge))
    GROUP BY ALL
    UNION ALL
    SELECT side, scope, period, feature, 'categorical', bucket, count(bucket) FROM texts GROUP BY ALL),
baseline_counts AS (SELECT scope, feature, bucket, n AS n_baseline FROM counts WHERE side = 'baseline'),
recent_counts AS (SELECT scope, period, feature, feature_type, bucket, n AS n_recent FROM counts WHERE side = 'recent'),
scored AS (SELECT scope, period, feature, feature_type, sum(n_recent)::BIGINT AS n_values
           FROM recent_counts GROUP BY ALL),
buckets AS (
    SELECT scope, period, feature, feature_type, bucket FROM scored JOIN bins USING (scope, feature)
    UNION SELECT scope, period, feature, feature_type, bucket FROM scored JOIN baseline_counts USING (scope, feature)
    UNION SELECT scope, period, feature, feature_type, bucket FROM recent_counts),
aligned AS (
    SELECT buckets.*, lower_edge, upper_edge, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_recent, 0) AS n_recent
    FROM buckets LEFT JOIN bins USING (scope, feature, bucket) LEFT JOIN baseline_counts USING (scope, feature, bucket)
    LEFT JOIN recent_counts USING (scope, period, feature, feature_type, bucket)
    WHERE bucket IS NOT NULL),
raw_shares AS (
    SELECT *, n_baseline / greatest(sum(n_baseline) OVER w, 1) AS p, n_recent / greatest(sum(n_recent) OVER w, 1) AS q
    FROM aligned WINDOW w AS (PARTITION BY scope, period, feature)),
shares AS (
    SELECT *, (greatest(q, 1e-12) - greatest(p, 1e-12)) * ln(greatest(q, 1e-12) / greatest(p, 1e-12)) AS psi_term,
           (p + 1e-12) / fsum(p + 1e-12) OVER w AS smooth_p, (q + 1e-12) / fsum(q + 1e-12) OVER w AS smooth_q,
           (smooth_p - smooth_q) / (smooth_p + smooth_q) AS gap
    FROM raw_shares WINDOW w AS (PARTITION BY scope, period, feature)),
measured AS (
    SELECT scope, period, feature, feature_type, if(feature_type = 'numeric', 'PSI', 'JSD') AS metric,
           sum((smooth_p + smooth_q) * (2 * gap * atanh(gap) + ln(if(abs(gap) < 0.5, 1 - gap * gap,
                                                                     (1 - gap) * (1 + gap))))) / 4 AS divergence,
           CASE WHEN metric = 'JSD' THEN sqrt(divergence) WHEN n_values > 0 THEN sum(psi_term) END AS value,
           coalesce(sum(n_baseline), 0)::BIGINT AS baseline_values, n_values AS recent_values,
           (n_values - coalesce(sum(n_recent) FILTER (feature_type = 'numeric' OR n_baseline > 0), 0))::BIGINT
               AS n_outside
    FROM scored LEFT JOIN shares USING (scope, period, feature, feature_type)
    GROUP BY scope, period, feature, feature_type, n_values),
scores AS (
    SELECT *, CASE WHEN value >= if(metric = 'PSI', 0.25, 0.3) THEN 'ALERT'
                   WHEN value >= if(metric = 'PSI', 0.1, 0.15) THEN 'WARN' ELSE 'OK' END AS status
    FROM measured)"""


def launch_drift_ctes(period_expr: str, table: str = "log") -> str:
    """Build `drift_ctes` comparing `table`, grouped by `period_expr`, with the first 30 days of the log."""
    recent_sql = f"SELECT *, 0 AS scope, {period_expr} AS period FROM {table}"
    return drift_ctes("SELECT *, 0 AS scope FROM first_30_days", recent_sql)


SCORE = "feature, feature_type, metric, value, status"
TRAILING = drift_ctes(
    "SELECT *, 0 AS scope FROM last_30_days",
    "SELECT *, 0 AS scope, 0 AS period FROM last_7_days",
)
_SINCE_LAUNCH = launch_drift_ctes("0", "last_7_days")

CREATE_BASELINE = f"""
WITH {LOG}, {TRAILING}
SELECT feature, bucket, feature_type, lower_edge, upper_edge, n_baseline AS n, p AS share FROM shares"""

DRIFT_REPORT = f"WITH {LOG}, {TRAILING} SELECT {SCORE} FROM scores"

DRIFT_FROM_LAUNCH = f"WITH {LOG}, {_SINCE_LAUNCH} SELECT {SCORE}, n_outside FROM scores"

DRIFT_BIN_DETAIL = f"""
WITH {LOG}, {_SINCE_LAUNCH}
SELECT feature, try_cast(bucket AS INT) AS bin, lower_edge, upper_edge, n_baseline, n_recent, psi_term
FROM shares WHERE feature_type = 'numeric'"""

DRIFT_CATEGORY_DETAIL = f"""
WITH {LOG}, {_SINCE_LAUNCH}
SELECT feature, bucket AS category, n_baseline, n_recent, p AS baseline_share, q AS recent_share,
       CASE WHEN n_baseline = 0 THEN 'new' WHEN n_recent = 0 THEN 'gone' ELSE 'both' END AS presence
FROM shares WHERE feature_type = 'categorical'"""

DRIFT_TREND = f"""
WITH {LOG}, {launch_drift_ctes("date_trunc('week', event_date)::DATE")}
SELECT period AS week_start, {SCORE} FROM scores"""

_BY_PREFECTURE = drift_ctes(
    "SELECT *, prefecture AS scope FROM last_30_days",
    "SELECT *, prefecture AS scope, 0 AS period FROM last_7_days WHERE prefecture IS NOT NULL",
    categories="city_ward, property_type, building_structure",
)

DRIFT_BY_PREFECTURE = f"""
WITH {LOG}, {_BY_PREFECTURE}
SELECT scope AS prefecture, {SCORE}, baseline_values AS n_baseline, recent_values AS n_recent FROM scores"""

_TRAINED_AND_SERVED = drift_ctes(
    f"""SELECT {_NUMERIC_FEATURES}, is_tokyo::DOUBLE AS is_tokyo, {_CATEGORICAL_FEATURES}, age_bucket, 0 AS scope
        FROM prepared WHERE split = 'train'""",
    f"""SELECT * REPLACE (coalesce(coverage_ratio, 60) AS coverage_ratio,
                          coalesce(floor_area_ratio, 200) AS floor_area_ratio),
               {IS_TOKYO} AS is_tokyo, {AGE_BUCKET} AS age_bucket, 0 AS scope, 0 AS period
        FROM last_7_days WHERE has_request""",
    f"{_NUMERIC_FEATURES}, is_tokyo",
    f"{_CATEGORICAL_FEATURES}, age_bucket",
)

TRAIN_SERVE_DRIFT = (
    f"WITH {LOG}, {TRADES_CTE}, {_TRAINED_AND_SERVED} SELECT {SCORE} FROM scores"
)

UNSEEN_CATEGORIES = f"""
WITH {LOG}, {TRADES_CTE},
sent AS (FROM log UNPIVOT (category FOR feature IN ({_CATEGORICAL_FEATURES}))),
trained AS (FROM prepared UNPIVOT (category FOR feature IN ({_CATEGORICAL_FEATURES})) WHERE split = 'train')
SELECT feature, category, count(*) AS n_requests, min(ts) AS first_seen, max(ts) AS last_seen
FROM sent ANTI JOIN trained USING (feature, category) GROUP BY ALL"""
