"""Reference SQL (DuckDB dialect) for the mart layout and the weekly publish."""

from shelfshare.operators.models_sql import (
    OFFLINE_MODEL_REPORT_SQL,
    ONLINE_MODEL_REPORT_SQL,
    model_report_history_sql,
)
from shelfshare.operators.shares_sql import CHANNEL_REPORT_SQL, SHARE_HISTORY_SQL
from shelfshare.operators.weeks_sql import LATEST_WEEK_SQL, READABLE_LABELS_CTE, prior_label

_WRITE_TIME = "strftime(make_timestamp(CAST(p.write_time AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')"

SHARE_MART_SQL = f"""
SELECT CAST(0 AS BIGINT) AS zzid, s.category, s.brand, '0' AS dateType, w.week AS date,
       s.channel AS line, '' AS channelType, '' AS model, CAST(0 AS BIGINT) AS ranking,
       CAST(0 AS BIGINT) AS modelRanking, CAST(0 AS DOUBLE) AS modelPrice, s.share AS marketshare,
       s.share_yoy AS marketshareMom, {_WRITE_TIME} AS writeTime, CAST(0 AS BIGINT) AS sales
FROM ({CHANNEL_REPORT_SQL}) s JOIN report_specs p ON p.category = s.category, ({LATEST_WEEK_SQL}) w
"""


def _model_rows(report_sql: str, line: str, ranking: str) -> str:
    return f"""
SELECT CAST(0 AS BIGINT) AS zzid, m.category, m.brand, '0' AS dateType, w.week AS date,
       '{line}' AS line, '' AS channelType, m.model, CAST({ranking} AS BIGINT) AS ranking,
       CAST(m.brand_rank AS BIGINT) AS modelRanking, m.avg_price AS modelPrice,
       m.model_share AS marketshare, CAST(NULL AS DOUBLE) AS marketshareMom,
       {_WRITE_TIME} AS writeTime, CAST(0 AS BIGINT) AS sales
FROM ({report_sql}) m JOIN report_specs p ON p.category = m.category, ({LATEST_WEEK_SQL}) w
"""


ONLINE_MODEL_MART_SQL = _model_rows(ONLINE_MODEL_REPORT_SQL, "up_model", "coalesce(m.overall_rank, 0)")
OFFLINE_MODEL_MART_SQL = _model_rows(OFFLINE_MODEL_REPORT_SQL, "off_model", "0")
MODEL_MART_SQL = f"{ONLINE_MODEL_MART_SQL} UNION ALL {OFFLINE_MODEL_MART_SQL}"
PUBLISH_WEEK_SQL = f"{SHARE_MART_SQL} UNION ALL {MODEL_MART_SQL}"
PUBLISH_WEEK_RERUN_SQL = f"{PUBLISH_WEEK_SQL} UNION ALL {PUBLISH_WEEK_SQL}"

# Mart rows of every readable online week, each week as its own reporting week.
_HISTORY_SHARE_ROWS = f"""
SELECT CAST(0 AS BIGINT) AS zzid, s.category, s.brand, '0' AS dateType, s.week AS date,
       s.channel AS line, '' AS channelType, '' AS model, CAST(0 AS BIGINT) AS ranking,
       CAST(0 AS BIGINT) AS modelRanking, CAST(0 AS DOUBLE) AS modelPrice, s.share AS marketshare,
       s.share_yoy AS marketshareMom, {_WRITE_TIME} AS writeTime, CAST(0 AS BIGINT) AS sales
FROM ({SHARE_HISTORY_SQL}) s JOIN report_specs p ON p.category = s.category
"""


def _history_model_rows(report_sql: str, line: str, ranking: str) -> str:
    return f"""
SELECT CAST(0 AS BIGINT) AS zzid, m.category, m.brand, '0' AS dateType, m.week AS date,
       '{line}' AS line, '' AS channelType, m.model, CAST({ranking} AS BIGINT) AS ranking,
       CAST(m.brand_rank AS BIGINT) AS modelRanking, m.avg_price AS modelPrice,
       m.model_share AS marketshare, CAST(NULL AS DOUBLE) AS marketshareMom,
       {_WRITE_TIME} AS writeTime, CAST(0 AS BIGINT) AS sales
FROM ({report_sql}) m JOIN report_specs p ON p.category = m.category
"""


PUBLISH_HISTORY_SQL = " UNION ALL ".join([
    _HISTORY_SHARE_ROWS,
    _history_model_rows(model_report_history_sql("online_weekly", True), "up_model",
                        "coalesce(m.overall_rank, 0)"),
    _history_model_rows(model_report_history_sql("offline_weekly", False), "off_model", "0"),
])


def republish_sql(cutoff: str) -> str:
    """Mart rows of every readable week whose own or prior-year rows were loaded after ``cutoff``."""
    return f"""
WITH {READABLE_LABELS_CTE},
late AS (
  SELECT DISTINCT week FROM (SELECT week, loaded_at FROM online_weekly
                             UNION ALL SELECT week, loaded_at FROM offline_weekly)
  WHERE loaded_at > TIMESTAMP '{cutoff}'
),
stale AS (
  SELECT week FROM readable
  WHERE week IN (SELECT week FROM late) OR {prior_label("week")} IN (SELECT week FROM late)
)
SELECT h.* FROM ({PUBLISH_HISTORY_SQL}) h WHERE h.date IN (SELECT week FROM stale)
"""


# Stale weeks after the last publish at 2027-05-01 00:00:00 UTC.
REPUBLISH_STALE_WEEKS_SQL = republish_sql("2027-05-01 00:00:00")
