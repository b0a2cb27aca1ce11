"""Reference SQL (DuckDB dialect) for the week rules, used to test the Spark operators.

The statements read tables registered as views under their own names
(``online_weekly``, ``offline_weekly``, ``report_specs``, ``load_batches``).
``REPORTING_WEEK_CTE`` defines ``wk(W, P)``: the reporting week and its
prior-year label, and is shared by every report statement.
"""

# A trimmed integer in ASCII digits, as DuckDB text.
_INT = "'[+-]?[0-9]+'"
_CANONICAL = "'[0-9]{2}W(0[1-9]|[1-4][0-9]|5[0-3])'"


def week_part(expr: str) -> str:
    """DuckDB expression for the integer that a part of a label reads as, or NULL."""
    return (f"CASE WHEN regexp_full_match(trim({expr}), {_INT}) "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END")


READABLE_LABELS_CTE = f"""
labels AS (
  SELECT week, {week_part("substr(week, 1, 2)")} AS yr, {week_part("substr(week, 4)")} AS wn
  FROM (SELECT DISTINCT week FROM online_weekly WHERE week IS NOT NULL)
),
readable AS (SELECT week, yr, wn FROM labels WHERE yr IS NOT NULL AND wn IS NOT NULL)
"""


def prior_label(expr: str) -> str:
    """DuckDB expression for the prior-year label of ``expr``."""
    head = f"substr({expr}, 1, 2)"
    return (f"CASE WHEN regexp_full_match({head}, {_INT}) THEN "
            f"lpad(CAST((((CAST({head} AS BIGINT) - 1) % 100) + 100) % 100 AS VARCHAR), 2, '0')"
            f" || substr({expr}, 3, 3) END")


REPORTING_WEEK_CTE = READABLE_LABELS_CTE + f""",
wk AS (
  SELECT W, {prior_label("W")} AS P FROM (
    SELECT week AS W FROM readable
    ORDER BY yr DESC, wn DESC, regexp_full_match(week, {_CANONICAL}) DESC, week
    LIMIT 1)
)
"""

LATEST_WEEK_SQL = f"WITH {REPORTING_WEEK_CTE} SELECT W AS week FROM wk"

LATEST_WEEK_SALES_SQL = f"""
WITH {REPORTING_WEEK_CTE}
SELECT o.* FROM online_weekly o JOIN wk ON o.week = wk.W
"""

PRIOR_YEAR_WEEK_SQL = f"SELECT *, {prior_label('week')} AS prior_week FROM online_weekly"

LOAD_WEEKLY_SOURCES_SQL = """
SELECT 'online' AS source, batch_id, week, category, brand, model, ec, volume, amount, loaded_at
FROM online_weekly
UNION ALL
SELECT 'offline', batch_id, week, category, brand, model, NULL, volume, amount, loaded_at
FROM offline_weekly
"""

_READABLE_ROW = f"({week_part('substr(week, 1, 2)')} IS NOT NULL AND {week_part('substr(week, 4)')} IS NOT NULL)"

QUARANTINE_UNREADABLE_WEEKS_SQL = f"""
SELECT source, batch_id, week, category, brand, model, volume, amount, loaded_at,
       CASE WHEN week IS NULL THEN 'null' ELSE 'unreadable' END AS reason
FROM ({LOAD_WEEKLY_SOURCES_SQL})
WHERE week IS NULL OR NOT {_READABLE_ROW}
"""

WEEK_LABEL_AUDIT_SQL = f"""
SELECT source, week, count(*) AS rows, CAST(sum(volume) AS BIGINT) AS units,
       coalesce({_READABLE_ROW}, false) AS readable
FROM ({LOAD_WEEKLY_SOURCES_SQL})
WHERE week IS NULL OR NOT regexp_full_match(week, {_CANONICAL})
GROUP BY source, week
"""
