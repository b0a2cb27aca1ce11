"""Reference SQL (DuckDB dialect) for the totals and data-quality reports."""

from shelfshare.operators.weeks_sql import LOAD_WEEKLY_SOURCES_SQL

_SALES = f"({LOAD_WEEKLY_SOURCES_SQL})"

WEEKLY_MARKET_TOTALS_SQL = f"""
SELECT source, category, week, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM {_SALES} GROUP BY source, category, week
"""

PLATFORM_WEEKLY_TOTALS_SQL = """
SELECT category, week, ec, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue
FROM online_weekly GROUP BY category, week, ec
"""

BRAND_WEEKLY_SUMMARY_SQL = f"""
SELECT source, category, week, brand, CAST(sum(volume) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(amount) AS DOUBLE) / NULLIF(CAST(sum(volume) AS DOUBLE), 0) AS avg_price
FROM {_SALES} GROUP BY source, category, week, brand
"""

_ROW = "batch_id, week, category, brand, model, ec, region, volume, amount, loaded_at"

REPEATED_ROW_REPORT_SQL = f"""
SELECT source, {_ROW}, count(*) AS copies FROM (
  SELECT 'online' AS source, {_ROW} FROM online_weekly
  UNION ALL
  SELECT 'offline', batch_id, week, category, brand, model, NULL, region, volume, amount, loaded_at
  FROM offline_weekly)
GROUP BY ALL HAVING count(*) > 1
"""

BATCH_RECONCILIATION_SQL = f"""
WITH facts AS (
  SELECT batch_id, source, week, volume FROM {_SALES} WHERE batch_id IS NOT NULL
),
ids AS (SELECT batch_id FROM facts UNION SELECT batch_id FROM load_batches),
m AS (SELECT batch_id, source AS manifest_source, week AS manifest_week FROM load_batches)
SELECT i.batch_id, m.batch_id IS NOT NULL AS in_manifest, m.manifest_source, m.manifest_week,
       count(*) FILTER (WHERE f.source = 'online') AS online_rows,
       count(*) FILTER (WHERE f.source = 'offline') AS offline_rows,
       CAST(sum(f.volume) AS BIGINT) AS units,
       CASE WHEN m.batch_id IS NOT NULL THEN
         count(*) FILTER (WHERE f.source IS NOT NULL AND f.week IS DISTINCT FROM m.manifest_week) END
         AS week_mismatch_rows,
       CASE WHEN m.batch_id IS NOT NULL THEN
         coalesce(bool_or(f.source IS NOT NULL AND f.source <> m.manifest_source), false) END
         AS source_mismatch
FROM ids i LEFT JOIN m ON m.batch_id = i.batch_id LEFT JOIN facts f ON f.batch_id = i.batch_id
GROUP BY i.batch_id, m.batch_id, m.manifest_source, m.manifest_week
"""

WEEK_LOAD_TIMELINE_SQL = f"""
WITH s AS (SELECT source, week, batch_id, loaded_at FROM {_SALES}),
f AS (SELECT source, week, min(loaded_at) AS first_loaded_at FROM s GROUP BY source, week)
SELECT s.source, s.week, count(*) AS rows, count(DISTINCT s.batch_id) AS files,
       min(s.loaded_at) AS first_loaded_at, max(s.loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE s.loaded_at > f.first_loaded_at + INTERVAL 7 DAY) AS late_rows
FROM s JOIN f ON f.source = s.source AND f.week IS NOT DISTINCT FROM s.week
GROUP BY s.source, s.week
"""

WEEKS_TO_REPUBLISH_SQL = f"""
SELECT source, week, count(*) AS rows_after, CAST(sum(volume) AS BIGINT) AS units_after,
       min(loaded_at) AS first_loaded_after
FROM {_SALES} WHERE loaded_at > TIMESTAMPTZ '2027-05-01 00:00:00+00'
GROUP BY source, week
"""

INPUT_PROFILE_SQL = """
WITH o AS (SELECT * FROM online_weekly), f AS (SELECT * FROM offline_weekly)
SELECT 'online' AS source, c.column_name, (SELECT count(*) FROM o) AS rows,
       CASE c.column_name
         WHEN 'batch_id' THEN (SELECT count(*) - count(batch_id) FROM o)
         WHEN 'week' THEN (SELECT count(*) - count(week) FROM o)
         WHEN 'category' THEN (SELECT count(*) - count(category) FROM o)
         WHEN 'brand' THEN (SELECT count(*) - count(brand) FROM o)
         WHEN 'model' THEN (SELECT count(*) - count(model) FROM o)
         WHEN 'ec' THEN (SELECT count(*) - count(ec) FROM o)
         WHEN 'region' THEN (SELECT count(*) - count(region) FROM o)
         WHEN 'volume' THEN (SELECT count(*) - count(volume) FROM o)
         WHEN 'amount' THEN (SELECT count(*) - count(amount) FROM o)
         WHEN 'loaded_at' THEN (SELECT count(*) - count(loaded_at) FROM o) END AS null_count,
       CASE c.column_name
         WHEN 'batch_id' THEN (SELECT count(DISTINCT batch_id) FROM o)
         WHEN 'week' THEN (SELECT count(DISTINCT week) FROM o)
         WHEN 'category' THEN (SELECT count(DISTINCT category) FROM o)
         WHEN 'brand' THEN (SELECT count(DISTINCT brand) FROM o)
         WHEN 'model' THEN (SELECT count(DISTINCT model) FROM o)
         WHEN 'ec' THEN (SELECT count(DISTINCT ec) FROM o)
         WHEN 'region' THEN (SELECT count(DISTINCT region) FROM o)
         WHEN 'volume' THEN (SELECT count(DISTINCT volume) FROM o)
         WHEN 'amount' THEN (SELECT count(DISTINCT amount) FROM o)
         WHEN 'loaded_at' THEN (SELECT count(DISTINCT loaded_at) FROM o) END AS distinct_count
FROM (VALUES ('batch_id'), ('week'), ('category'), ('brand'), ('model'), ('ec'), ('region'),
             ('volume'), ('amount'), ('loaded_at')) c(column_name)
UNION ALL
SELECT 'offline', c.column_name, (SELECT count(*) FROM f),
       CASE c.column_name
         WHEN 'batch_id' THEN (SELECT count(*) - count(batch_id) FROM f)
         WHEN 'week' THEN (SELECT count(*) - count(week) FROM f)
         WHEN 'category' THEN (SELECT count(*) - count(category) FROM f)
         WHEN 'brand' THEN (SELECT count(*) - count(brand) FROM f)
         WHEN 'model' THEN (SELECT count(*) - count(model) FROM f)
         WHEN 'region' THEN (SELECT count(*) - count(region) FROM f)
         WHEN 'volume' THEN (SELECT count(*) - count(volume) FROM f)
         WHEN 'amount' THEN (SELECT count(*) - count(amount) FROM f)
         WHEN 'loaded_at' THEN (SELECT count(*) - count(loaded_at) FROM f) END,
       CASE c.column_name
         WHEN 'batch_id' THEN (SELECT count(DISTINCT batch_id) FROM f)
         WHEN 'week' THEN (SELECT count(DISTINCT week) FROM f)
         WHEN 'category' THEN (SELECT count(DISTINCT category) FROM f)
         WHEN 'brand' THEN (SELECT count(DISTINCT brand) FROM f)
         WHEN 'model' THEN (SELECT count(DISTINCT model) FROM f)
         WHEN 'region' THEN (SELECT count(DISTINCT region) FROM f)
         WHEN 'volume' THEN (SELECT count(DISTINCT volume) FROM f)
         WHEN 'amount' THEN (SELECT count(DISTINCT amount) FROM f)
         WHEN 'loaded_at' THEN (SELECT count(DISTINCT loaded_at) FROM f) END
FROM (VALUES ('batch_id'), ('week'), ('category'), ('brand'), ('model'), ('region'),
             ('volume'), ('amount'), ('loaded_at')) c(column_name)
"""

# Batches whose row multiset (all columns but batch_id and loaded_at) repeats an earlier batch's.
_ROW_ORDER = ", ".join(f"{c} NULLS LAST" for c in
                       ("week", "category", "brand", "model", "ec", "region", "volume", "amount"))
REDELIVERED_FILES_SQL = f"""
WITH rows AS (
  SELECT 'online' AS source, batch_id, loaded_at, week, category, brand, model, ec, region, volume, amount
  FROM online_weekly WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT 'offline', batch_id, loaded_at, week, category, brand, model, NULL, region, volume, amount
  FROM offline_weekly WHERE batch_id IS NOT NULL
),
content AS (
  SELECT source, batch_id, min(loaded_at) AS first_load, count(*) AS rows,
         list(struct_pack(week, category, brand, model, ec, region, volume, amount) ORDER BY {_ROW_ORDER}) AS c
  FROM rows GROUP BY source, batch_id
),
sets AS (
  SELECT source, batch_id, rows,
         first_value(batch_id) OVER (PARTITION BY source, c ORDER BY first_load NULLS LAST, batch_id)
           AS original_batch_id,
         count(*) OVER (PARTITION BY source, c) AS members
  FROM content
)
SELECT source, batch_id, original_batch_id, CAST(rows AS BIGINT) AS rows
FROM sets WHERE members > 1 AND batch_id <> original_batch_id
"""

MODEL_LAUNCHES_SQL = """
WITH tracked AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs),
sales AS (
  SELECT category, brand, model, volume, loaded_at AS online_since, NULL::TIMESTAMPTZ AS store_since FROM online_weekly
  UNION ALL SELECT category, brand, model, volume, NULL, loaded_at FROM offline_weekly)
SELECT category, brand, model, (category, brand) IN (SELECT (category, brand) FROM tracked) AS tracked,
       min(online_since) AS online_since, min(store_since) AS store_since
FROM sales
WHERE volume > 0 AND brand IS NOT NULL AND model IS NOT NULL AND category IN (SELECT category FROM report_specs)
GROUP BY category, brand, model
"""
