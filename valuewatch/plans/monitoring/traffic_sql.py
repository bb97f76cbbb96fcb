"""DuckDB SQL equivalents of the `traffic` jobs that produce exact results."""

from valuewatch.plans.common_sql import LOG

VOLUME_ROLLUP = f"""
WITH {LOG},
periods AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM log),
labelled AS (
    SELECT grain, date_trunc(grain, ts)::DATE AS period_start,
           unnest(['all', 'property_type', 'building_structure']) AS dimension,
           unnest(['All', coalesce(property_type, 'unknown'), coalesce(building_structure, 'unknown')]) AS category
    FROM periods)
SELECT *, count(*) AS n_predictions FROM labelled GROUP BY ALL"""

ERROR_RATE_BY_FEATURE = f"""
WITH {LOG}
SELECT feature, coalesce(label, 'unknown') AS category, count(*) AS n_requests,
       count(*) FILTER (status = 'error') AS n_errors, n_errors / n_requests AS error_ratio
FROM log UNPIVOT INCLUDE NULLS (label FOR feature IN (prefecture, property_type)) GROUP BY feature, category"""

SERVICE_LEVELS = f"""
WITH {LOG}
SELECT event_date, count(*) AS n_requests, avg(if(status = 'error', 1, 0)) AS error_rate,
       count(DISTINCT date_trunc('minute', ts)) AS active_minutes,
       count(DISTINCT date_trunc('minute', ts)) FILTER (status = 'success') / active_minutes AS availability
FROM log GROUP BY event_date"""

VOLUME_SPIKE_DAYS = f"""
WITH {LOG}
SELECT *, avg(n_predictions) OVER (history ROWS 2 PRECEDING) AS recent_mean,
       avg(n_predictions) OVER history AS overall_mean, recent_mean > 2 * overall_mean AS is_spike
FROM (SELECT coalesce(prefecture, 'unknown') AS prefecture, event_date, count(*) AS n_predictions FROM log GROUP BY ALL)
WINDOW history AS (PARTITION BY prefecture ORDER BY event_date)"""

TRAILING_HOUR_VOLUME = f"""
WITH {LOG},
steps AS (SELECT ceil(epoch_us(ts) / 300e6)::BIGINT AS step, count(*) FILTER (status = 'success') AS n
          FROM log GROUP BY ALL),
ticks AS (SELECT unnest(range(min(step), max(step) + 1)) AS step FROM steps)
SELECT make_timestamp(step * 300000000) AS tick,
       coalesce(sum(n) OVER (ORDER BY step ROWS 11 PRECEDING), 0)::BIGINT AS n_predictions
FROM ticks LEFT JOIN steps USING (step)"""
