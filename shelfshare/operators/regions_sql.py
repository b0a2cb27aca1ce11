"""Reference SQL (DuckDB dialect) for units per region against the expected ones."""

from shelfshare.operators.weeks_sql import REPORTING_WEEK_CTE

REGION_GAPS_SQL = f"""
WITH {REPORTING_WEEK_CTE},
tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs),
sales AS (SELECT source, category, brand, region, coalesce(volume, 0) AS volume
          FROM (SELECT 'online' AS source, week, category, brand, region, volume FROM online_weekly UNION ALL
                SELECT 'offline', week, category, brand, region, volume FROM offline_weekly), wk WHERE week = W),
regions AS (SELECT source, category, region, sum(volume) AS m FROM sales GROUP BY ALL),
brands AS (SELECT source, category, brand, sum(volume) AS b FROM sales JOIN tracked USING (category, brand) GROUP BY ALL),
totals AS (SELECT source, category, sum(volume) AS t FROM sales GROUP BY ALL)
SELECT b.source, b.category, b.brand, r.region,
       CAST(coalesce((SELECT sum(volume) FROM sales s WHERE s.source = b.source AND s.category = b.category
                      AND s.brand = b.brand AND s.region IS NOT DISTINCT FROM r.region), 0) AS BIGINT) AS units,
       CAST(m AS BIGINT) AS market_units, CAST(m AS DOUBLE) * b / nullif(t, 0) AS expected_units
FROM brands b JOIN regions r USING (source, category) JOIN totals t USING (source, category)
"""
