"""DuckDB reference queries for the `history` jobs."""

from valuewatch.plans.common_sql import RUNS

MODEL_HISTORY = f"""
WITH {RUNS}
SELECT run_dir, saved_at, coalesce(tag, 'unknown') AS tag, mae, coalesce(rmse, 0) AS rmse, coalesce(mape, 0) AS mape,
       (row_number() OVER (ORDER BY saved_at DESC, run_dir DESC))::INT AS recency, recency <= 5 AS is_recent,
       coalesce(mae < 20000000 AND runs.mape < 50, false) AS gate_passed
FROM runs"""

PROMOTION_TIMELINE = f"""
WITH {RUNS}
SELECT run_dir, saved_at, mae, promoted, arg_min(run_dir, mae) FILTER (promoted) OVER so_far AS production_run_dir,
       min(mae) OVER so_far AS production_mae
FROM judged_runs WINDOW so_far AS (ORDER BY saved_at, run_dir)"""
