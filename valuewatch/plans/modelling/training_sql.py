"""DuckDB SQL equivalents of the `training` jobs that do not require a fitted model."""

from valuewatch.plans.trades.preparation_sql import TRADES_CTE


def _standardized(column: str) -> str:
    stddev_query = (
        f"SELECT if(min({column}) = max({column}), 1, stddev_pop({column})) FROM train"
    )
    return f"({column} - (SELECT avg({column}) FROM train)) / ({stddev_query})"


ENCODE_FEATURES = f"""
WITH {TRADES_CTE},
complete AS (FROM prepared WHERE building_age_years + coverage_ratio + floor_area_ratio IS NOT NULL),
train AS (FROM complete WHERE split = 'train'),
categories AS (
    SELECT trade_id, split, unnest([1, 2, 3, 4, 5]) AS feature,
           unnest([prefecture, city_ward, property_type, building_structure, age_bucket]) AS category
    FROM complete),
levels AS (
    SELECT *, (row_number() OVER (ORDER BY feature, category NULLS LAST) - 1)::INT AS id
    FROM (SELECT DISTINCT feature, category FROM categories WHERE split = 'train')),
encoded AS (
    SELECT trade_id, coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS level_ids,
           (5 - count(id))::INT AS n_unseen
    FROM categories c LEFT JOIN levels l ON c.feature = l.feature AND c.category IS NOT DISTINCT FROM l.category
    GROUP BY ALL)
SELECT trade_id, split, {_standardized("effective_area_m2")} AS z_area, {_standardized("building_age_years")} AS z_age,
       {_standardized("coverage_ratio")} AS z_coverage, {_standardized("floor_area_ratio")} AS z_floor_ratio,
       {_standardized("is_tokyo")} AS z_tokyo, level_ids, n_unseen
FROM complete JOIN encoded USING (trade_id)"""
