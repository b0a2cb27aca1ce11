"""Reference SQL (DuckDB dialect) for the effects of misspelt, late and repeated deliveries."""

from shelfshare.operators.weeks_sql import LOAD_WEEKLY_SOURCES_SQL

_TRACKED = "tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs)"


def _narrow(name: str) -> str:
    wide = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000\u00a0"
    plain = "".join(chr(c) for c in range(0x21, 0x7F)) + "  "
    return f"trim(translate({name}, '{wide}', '{plain.replace(chr(39), chr(39) * 2)}'), ' ')"


def _spelling_key(name: str) -> str:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate({_narrow(name)}, '{upper}', '{upper.lower()}')"


MISSED_BRAND_SPELLINGS_SQL = f"""
WITH {_TRACKED},
names AS (
  SELECT source, category, brand, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS units
  FROM ({LOAD_WEEKLY_SOURCES_SQL}) WHERE brand IS NOT NULL GROUP BY ALL)
SELECT n.source, n.category, t.brand, n.brand AS spelling, n.rows, n.units,
       CAST(n.units AS DOUBLE) / nullif(e.units, 0) AS missed_ratio
FROM names n JOIN tracked t ON t.category = n.category AND {_spelling_key("t.brand")} = {_spelling_key("n.brand")}
LEFT JOIN names e ON e.source = n.source AND e.category = n.category AND e.brand = t.brand
WHERE (n.category, n.brand) NOT IN (SELECT (category, brand) FROM tracked)
"""

SHARE_RESTATEMENTS_SQL = f"""
WITH {_TRACKED},
sales AS (
  SELECT *, coalesce(loaded_at > min(loaded_at) OVER (PARTITION BY source, week) + INTERVAL 7 DAY, false) AS late
  FROM ({LOAD_WEEKLY_SOURCES_SQL}) WHERE week IS NOT NULL),
market AS (
  SELECT source, category, week, sum(volume) AS total, sum(volume) FILTER (NOT late) AS first_total
  FROM sales GROUP BY ALL HAVING bool_or(late)),
brands AS (
  SELECT source, category, week, brand, sum(volume) AS units, sum(volume) FILTER (NOT late) AS first_units,
         CAST(coalesce(sum(volume) FILTER (late), 0) AS BIGINT) AS late_units
  FROM sales JOIN tracked USING (category, brand) GROUP BY ALL)
SELECT source, category, week, brand, late_units,
       CAST(first_units AS DOUBLE) / nullif(first_total, 0) AS first_share,
       CAST(units AS DOUBLE) / nullif(total, 0) AS share,
       CAST(units AS DOUBLE) / nullif(total, 0) - CAST(first_units AS DOUBLE) / nullif(first_total, 0) AS share_change
FROM brands JOIN market USING (source, category, week)
"""

# A file's content as one sorted list of its rows, compared as a whole.
RETRACT_REDELIVERED_FILES_SQL = f"""
WITH {_TRACKED},
sales AS (
  SELECT 'online' AS source, batch_id, loaded_at, category, week, brand, volume,
         struct_pack(week, category, brand, model, ec, region, volume, amount) AS content FROM online_weekly
  UNION ALL
  SELECT 'offline', batch_id, loaded_at, category, week, brand, volume,
         struct_pack(week, category, brand, model, ec := NULL::VARCHAR, region, volume, amount) FROM offline_weekly),
files AS (
  SELECT source, batch_id, min(loaded_at) AS loaded_at, list_sort(list(CAST(content AS VARCHAR))) AS content
  FROM sales WHERE batch_id IS NOT NULL GROUP BY ALL),
copies AS (
  SELECT source, batch_id FROM files
  QUALIFY row_number() OVER (PARTITION BY source, content ORDER BY loaded_at NULLS LAST, batch_id) > 1),
flagged AS (SELECT s.*, c.batch_id IS NOT NULL AS copied FROM sales s LEFT JOIN copies c USING (source, batch_id)),
market AS (
  SELECT source, category, week, sum(volume) AS total, sum(volume) FILTER (NOT copied) AS clean_total
  FROM flagged WHERE week IS NOT NULL GROUP BY ALL HAVING bool_or(copied)),
brands AS (
  SELECT source, category, week, brand, sum(volume) AS units, sum(volume) FILTER (NOT copied) AS clean_units,
         CAST(coalesce(sum(volume) FILTER (copied), 0) AS BIGINT) AS copied_units
  FROM flagged JOIN tracked USING (category, brand) GROUP BY ALL)
SELECT source, category, week, brand, copied_units,
       CAST(units AS DOUBLE) / nullif(total, 0) AS share,
       CAST(clean_units AS DOUBLE) / nullif(clean_total, 0) AS clean_share
FROM brands JOIN market USING (source, category, week)
"""

CLEAN_SALES_HISTORY_SQL = f"""
WITH sales AS (
  SELECT 'online' AS source, batch_id, week, category, brand, model, ec, region, volume, amount, loaded_at FROM online_weekly
  UNION ALL
  SELECT 'offline', batch_id, week, category, brand, model, NULL, region, volume, amount, loaded_at FROM offline_weekly),
names AS (SELECT brand, {_spelling_key("brand")} AS name, count(*) AS n FROM sales WHERE brand IS NOT NULL GROUP BY ALL),
usual AS (SELECT name, brand AS usual FROM names QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, brand) = 1),
labels AS (SELECT week, regexp_extract({_narrow("week")}, '^(20)?([0-9][0-9])[Ww-]([0-9][0-9]?)$', ['century', 'yr', 'wn']) AS part
           FROM (SELECT DISTINCT week FROM sales WHERE week IS NOT NULL))
SELECT source, batch_id, part.yr || 'W' || lpad(part.wn, 2, '0') AS week, category, usual AS brand, model, ec, region,
       volume, amount, loaded_at
FROM sales JOIN labels USING (week) LEFT JOIN names USING (brand) LEFT JOIN usual USING (name)
WHERE TRY_CAST(part.wn AS INTEGER) BETWEEN 1 AND 53
"""
