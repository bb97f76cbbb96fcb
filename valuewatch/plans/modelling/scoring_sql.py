"""DuckDB SQL equivalents of the `scoring` jobs that do not require a fitted model."""

from valuewatch.plans.common_sql import AGE_BUCKET, IS_TOKYO

_VALIDATION_CTE = """
checked AS (
    SELECT DISTINCT *, concat_ws(',',
        if(prefecture IS NOT NULL, NULL, 'prefecture'),
        if(city_ward IS NOT NULL, NULL, 'city_ward'),
        if(property_type IN ('マンション', '戸建て', '土地'), NULL, 'property_type'),
        if(building_structure IN ('RC', 'SRC', '木造') OR (api_version = 1 AND building_structure = '鉄骨')
           OR (api_version != 1 AND building_structure IN ('鉄骨造', 'その他')), NULL, 'building_structure'),
        if(isfinite(building_age_years) AND building_age_years >= 0, NULL, 'building_age_years'),
        if(isfinite(effective_area_m2) AND effective_area_m2 > 0, NULL, 'effective_area_m2'),
        if(coalesce(coverage_ratio, 0) BETWEEN 0 AND 100, NULL, 'coverage_ratio'),
        if(coalesce(floor_area_ratio, 0) BETWEEN 0 AND 1000, NULL, 'floor_area_ratio')) AS broken_fields
    FROM price_requests)"""

VALIDATE_REQUESTS = f"WITH {_VALIDATION_CTE} SELECT request_id, broken_fields = '' AS is_valid, broken_fields FROM checked"

REQUEST_FEATURES = f"""
WITH {_VALIDATION_CTE}
SELECT request_id, prefecture, city_ward, property_type, building_structure, {AGE_BUCKET} AS age_bucket,
       effective_area_m2, building_age_years, coalesce(coverage_ratio, 60) AS coverage_ratio,
       coalesce(floor_area_ratio, 200) AS floor_area_ratio, {IS_TOKYO} AS is_tokyo
FROM checked WHERE broken_fields = ''"""
