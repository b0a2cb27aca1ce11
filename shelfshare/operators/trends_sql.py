"""Reference SQL (DuckDB dialect) for shares over several weeks."""

from shelfshare.operators.weeks_sql import LOAD_WEEKLY_SOURCES_SQL, READABLE_LABELS_CTE, REPORTING_WEEK_CTE, week_part

_TRACKED = "tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs)"

SHARE_HISTORY_ROLLING_SQL = f"""
WITH {READABLE_LABELS_CTE}, {_TRACKED},
weeks AS (SELECT yr, wn, row_number() OVER (ORDER BY yr, wn) AS place FROM (SELECT DISTINCT yr, wn FROM readable)),
places AS (SELECT week, place FROM readable JOIN weeks USING (yr, wn)),
sales AS (SELECT category, brand, volume, place AS sold FROM online_weekly JOIN places USING (week)),
market AS (SELECT w.place, s.category, sum(volume) AS total
           FROM weeks w JOIN sales s ON s.sold BETWEEN w.place - 3 AND w.place GROUP BY ALL),
brands AS (SELECT w.place, s.category, s.brand, CAST(sum(volume) AS BIGINT) AS units
           FROM weeks w JOIN sales s ON s.sold BETWEEN w.place - 3 AND w.place
           JOIN tracked USING (category, brand) GROUP BY ALL)
SELECT category, week, brand, least(place, 4) AS weeks, units, CAST(units AS DOUBLE) / nullif(total, 0) AS share
FROM brands JOIN market USING (place, category) JOIN places USING (place)
"""

SHARE_YEAR_TO_DATE_SQL = f"""
WITH {REPORTING_WEEK_CTE}, {_TRACKED},
latest AS (SELECT yr, wn FROM readable JOIN wk ON week = W),
sales AS (
  SELECT source, category, brand, volume, s.yr = l.yr AS now
  FROM (SELECT *, {week_part("substr(week, 1, 2)")} AS yr, {week_part("substr(week, 4)")} AS wn
        FROM ({LOAD_WEEKLY_SOURCES_SQL})) s, latest l
  WHERE s.wn BETWEEN 1 AND l.wn AND s.yr IN (l.yr, (l.yr + 99) % 100)),
market AS (SELECT source, category, sum(volume) FILTER (now) AS total, sum(volume) FILTER (NOT now) AS total0
           FROM sales GROUP BY ALL),
brands AS (SELECT source, category, brand, CAST(sum(volume) FILTER (now) AS BIGINT) AS units,
                  sum(volume) FILTER (NOT now) AS units0
           FROM sales JOIN tracked USING (category, brand) GROUP BY ALL HAVING bool_or(now) AND bool_or(NOT now))
SELECT source, category, brand, units, CAST(units AS DOUBLE) / nullif(total, 0) AS share,
       CAST(units AS DOUBLE) / nullif(total, 0) - CAST(units0 AS DOUBLE) / nullif(total0, 0) AS share_yoy
FROM brands JOIN market USING (source, category)
"""
