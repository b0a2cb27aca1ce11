"""Reference SQL (DuckDB dialect) for promotions and for platform prices against store prices."""

from shelfshare.operators.weeks_sql import LOAD_WEEKLY_SOURCES_SQL, REPORTING_WEEK_CTE, week_part

_TRACKED = "tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs)"

CHANNEL_PRICE_GAP_SQL = f"""
WITH {REPORTING_WEEK_CTE}, {_TRACKED},
platforms AS (SELECT category, brand, model, ec AS platform, CAST(sum(volume) AS BIGINT) AS u, CAST(sum(amount) AS DOUBLE) AS r
              FROM online_weekly, wk WHERE week = W GROUP BY ALL),
stores AS (SELECT category, brand, model, CAST(sum(volume) AS BIGINT) AS u, CAST(sum(amount) AS DOUBLE) AS r
           FROM offline_weekly, wk WHERE week = W GROUP BY ALL)
SELECT category, brand, model, platform, p.u AS platform_units, p.r / p.u AS platform_price,
       s.u AS store_units, s.r / s.u AS store_price, (p.r / p.u) / (s.r / s.u) AS price_ratio
FROM platforms p JOIN stores s USING (category, brand, model) JOIN tracked USING (category, brand)
WHERE p.u > 0 AND p.r > 0 AND s.u > 0 AND s.r > 0
"""

PROMOTION_PRICES_SQL = f"""
WITH {REPORTING_WEEK_CTE}, {_TRACKED},
recent AS (SELECT DISTINCT yr, wn FROM readable ORDER BY yr DESC, wn DESC LIMIT 13),
sales AS (
  SELECT source, category, brand, model, volume, amount, week = W AS now, CAST(amount AS DOUBLE) / volume AS price
  FROM (SELECT *, {week_part("substr(week, 1, 2)")} AS yr, {week_part("substr(week, 4)")} AS wn
        FROM ({LOAD_WEEKLY_SOURCES_SQL}) WHERE model IS NOT NULL AND volume > 0 AND amount > 0)
  JOIN recent USING (yr, wn) JOIN tracked USING (category, brand), wk),
usual AS (SELECT source, category, brand, model, median(price) AS usual_price FROM sales GROUP BY ALL)
SELECT source, category, brand, model, usual_price, CAST(sum(volume) AS BIGINT) AS units,
       CAST(coalesce(sum(volume) FILTER (price < 0.9::DOUBLE * usual_price), 0) AS BIGINT) AS promotion_units,
       CAST(sum(amount) FILTER (price >= 0.9::DOUBLE * usual_price) AS DOUBLE)
         / sum(volume) FILTER (price >= 0.9::DOUBLE * usual_price) AS regular_price,
       CAST(sum(amount) FILTER (price < 0.9::DOUBLE * usual_price) AS DOUBLE)
         / sum(volume) FILTER (price < 0.9::DOUBLE * usual_price) AS promotion_price
FROM sales JOIN usual USING (source, category, brand, model) WHERE now GROUP BY ALL
"""
