"""Reference SQL (DuckDB dialect) for the breakdown of revenue by models, units and prices."""

from shelfshare.operators.weeks_sql import LOAD_WEEKLY_SOURCES_SQL, REPORTING_WEEK_CTE

_TRACKED = "tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs)"

REVENUE_CHANGE_BREAKDOWN_SQL = f"""
WITH {REPORTING_WEEK_CTE}, {_TRACKED},
sales AS (
  SELECT source, category, brand, model, week = W AS now, coalesce(volume, 0) AS volume, coalesce(amount, 0) AS amount
  FROM ({LOAD_WEEKLY_SOURCES_SQL}), wk WHERE week IN (W, P)),
models AS (
  SELECT source, category, brand, model, bool_or(now) AS sold, bool_or(NOT now) AS sold0,
         coalesce(sum(volume) FILTER (now), 0) AS u, coalesce(sum(volume) FILTER (NOT now), 0) AS u0,
         coalesce(sum(amount) FILTER (now), 0) AS r, coalesce(sum(amount) FILTER (NOT now), 0) AS r0
  FROM sales JOIN tracked USING (category, brand) GROUP BY ALL)
SELECT source, category, brand, sum(r) AS revenue, sum(r0) AS prior_revenue,
       coalesce(sum(r) FILTER (NOT sold0), 0) AS new_models,
       coalesce(-sum(r0) FILTER (NOT sold), 0) AS departed_models,
       coalesce(sum((u - u0) * CAST(r0 AS DOUBLE) / u0) FILTER (sold AND sold0 AND u > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum(r - u * CAST(r0 AS DOUBLE) / u0) FILTER (sold AND sold0 AND u > 0 AND u0 > 0), 0) AS price_effect,
       coalesce(sum(r - r0) FILTER (sold AND sold0 AND NOT (u > 0 AND u0 > 0)), 0) AS other_change
FROM models GROUP BY ALL HAVING bool_or(sold) AND bool_or(sold0)
"""

PRICE_BAND_SHARE_SQL = f"""
WITH {REPORTING_WEEK_CTE}, {_TRACKED},
models AS (
  SELECT source, category, brand, model, sum(volume) AS units, sum(amount) AS revenue
  FROM ({LOAD_WEEKLY_SOURCES_SQL}), wk WHERE week = W GROUP BY ALL),
bands AS (
  SELECT source, category, brand, units, CASE WHEN model IS NOT NULL AND units != 0
         THEN CAST(floor(CAST(revenue AS DOUBLE) / CAST(units AS DOUBLE) / 1000) * 1000 AS BIGINT) END AS price_from
  FROM models),
market AS (SELECT source, category, price_from, sum(units) AS total FROM bands GROUP BY ALL)
SELECT source, category, b.price_from, brand, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(units) AS DOUBLE) / nullif(any_value(total), 0) AS band_share
FROM bands b JOIN tracked USING (category, brand)
JOIN market m USING (source, category) WHERE m.price_from IS NOT DISTINCT FROM b.price_from
GROUP BY source, category, b.price_from, brand
"""
