"""Reference SQL (DuckDB dialect) for the brand league table and the new/departed brands."""

from shelfshare.operators.weeks_sql import REPORTING_WEEK_CTE

NEW_AND_DEPARTED_BRANDS_SQL = f"""
WITH {REPORTING_WEEK_CTE},
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs),
present AS (
  SELECT 'online' AS source, category, brand, week FROM online_weekly
  UNION ALL SELECT 'offline', category, brand, week FROM offline_weekly
),
flags AS (
  SELECT b.category, s.source, b.brand,
         bool_or(p.week = wk.W) AS in_w, bool_or(p.week = wk.P) AS in_p
  FROM spec_brand b CROSS JOIN (VALUES ('online'), ('offline')) s(source) CROSS JOIN wk
  LEFT JOIN present p ON p.category = b.category AND p.brand = b.brand AND p.source = s.source
   AND p.week IN (wk.W, wk.P)
  GROUP BY b.category, s.source, b.brand
)
SELECT category, source, brand, CASE WHEN coalesce(in_w, false) THEN 'new' ELSE 'departed' END AS status
FROM flags WHERE coalesce(in_w, false) <> coalesce(in_p, false)
"""

BRAND_RANK_SQL = f"""
WITH {REPORTING_WEEK_CTE},
sales AS (
  SELECT 'online' AS source, category, brand, volume, week FROM online_weekly
  UNION ALL SELECT 'offline', category, brand, volume, week FROM offline_weekly
),
units AS (
  SELECT s.category, s.source, s.brand, sum(s.volume) AS units
  FROM sales s, wk WHERE s.week = wk.W AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.category, s.source, s.brand
),
tot AS (SELECT category, source, sum(units) AS total FROM units GROUP BY category, source)
SELECT u.category, u.source, u.brand, CAST(u.units AS BIGINT) AS units,
       CAST(u.units AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS share,
       row_number() OVER (PARTITION BY u.category, u.source ORDER BY u.units DESC NULLS LAST, u.brand) AS brand_rank
FROM units u JOIN tot t ON t.category = u.category AND t.source = u.source
WHERE u.brand IS NOT NULL
"""

# Tracked brands' weighted price against their category's, per source, with year-on-year change.
BRAND_PRICE_INDEX_SQL = f"""
WITH {REPORTING_WEEK_CTE},
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs),
sales AS (
  SELECT 'online' AS source, category, brand, volume, amount, week FROM online_weekly
  UNION ALL SELECT 'offline', category, brand, volume, amount, week FROM offline_weekly
),
grp AS (
  SELECT s.source, CASE WHEN s.week = wk.W THEN 'W' ELSE 'P' END AS period, s.category, s.brand,
         sum(s.volume) AS units, sum(s.amount) AS revenue
  FROM sales s, wk WHERE s.week IN (wk.W, wk.P) AND s.category IN (SELECT category FROM report_specs)
  GROUP BY ALL
),
mkt AS (
  SELECT source, period, category,
         CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(sum(units) AS DOUBLE), 0) AS market_avg_price
  FROM grp GROUP BY ALL
),
priced AS (
  SELECT g.source, g.period, g.category, g.brand, g.units,
         CAST(g.revenue AS DOUBLE) / NULLIF(CAST(g.units AS DOUBLE), 0) AS avg_price, m.market_avg_price
  FROM grp g JOIN mkt m USING (source, period, category)
  JOIN spec_brand b ON b.category = g.category AND b.brand = g.brand
),
idx AS (SELECT *, avg_price / NULLIF(market_avg_price, 0) AS price_index FROM priced)
SELECT c.category, c.source, c.brand, CAST(c.units AS BIGINT) AS units, c.avg_price, c.market_avg_price,
       c.price_index, c.price_index - p.price_index AS price_index_yoy
FROM idx c LEFT JOIN idx p
  ON p.category = c.category AND p.source = c.source AND p.brand = c.brand AND p.period = 'P'
WHERE c.period = 'W'
"""
