"""Reference SQL (DuckDB dialect) for the share reports, written from the formulas.

It uses plain aggregates and joins, one per channel, so it checks the
single-pass window plan of :mod:`shelfshare.operators.shares` independently.
``channel_sql`` builds the statement for any set of channels and switches.
"""

from shelfshare.operators.weeks_sql import READABLE_LABELS_CTE, REPORTING_WEEK_CTE, prior_label

_INPUTS = """
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand FROM report_specs),
spec_plat AS (SELECT DISTINCT category, unnest(platforms) AS platform FROM report_specs),
on_rows AS (
  SELECT wk.W AS rw, o.category, o.brand, o.ec, o.volume,
         CASE WHEN o.week = wk.W THEN 'W' ELSE 'P' END AS period
  FROM online_weekly o, wk
  WHERE o.week IN (wk.W, wk.P) AND o.category IN (SELECT category FROM report_specs)
),
off_rows AS (
  SELECT wk.W AS rw, o.category, o.brand, o.volume, CASE WHEN o.week = wk.W THEN 'W' ELSE 'P' END AS period
  FROM offline_weekly o, wk
  WHERE o.week IN (wk.W, wk.P) AND o.category IN (SELECT category FROM report_specs)
),
on_tot AS (SELECT rw, category, period, sum(volume) AS den FROM on_rows GROUP BY rw, category, period),
off_tot AS (SELECT rw, category, period, sum(volume) AS den FROM off_rows GROUP BY rw, category, period)
"""

_SAME = "t.rw = n.rw AND t.category = n.category AND t.period = n.period"

_CHANNELS = {
    "platforms": """
  SELECT n.rw, n.category, n.brand, n.channel, n.period, n.num, d.den, NULL AS mkt FROM (
    SELECT r.rw, r.category, r.brand, r.ec AS channel, r.period, sum(r.volume) AS num
    FROM on_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
    JOIN spec_plat p ON p.category = r.category AND p.platform = r.ec
    GROUP BY r.rw, r.category, r.brand, r.ec, r.period) n
  LEFT JOIN (SELECT rw, category, ec, period, sum(volume) AS den FROM on_rows
             GROUP BY rw, category, ec, period) d
    ON d.rw = n.rw AND d.category = n.category AND d.ec = n.channel AND d.period = n.period""",
    "up_other": f"""
  SELECT n.rw, n.category, n.brand, 'up_other', n.period, n.num, t.den, NULL FROM (
    SELECT r.rw, r.category, r.brand, r.period, sum(r.volume) AS num
    FROM on_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
    WHERE r.ec IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM spec_plat p WHERE p.category = r.category AND p.platform = r.ec)
    GROUP BY r.rw, r.category, r.brand, r.period) n
  LEFT JOIN on_tot t ON {_SAME}""",
    "up": f"""
  SELECT n.rw, n.category, n.brand, 'up', n.period, n.num, t.den, NULL FROM (
    SELECT r.rw, r.category, r.brand, r.period, sum(r.volume) AS num
    FROM on_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
    GROUP BY r.rw, r.category, r.brand, r.period) n
  LEFT JOIN on_tot t ON {_SAME}""",
    "off": f"""
  SELECT n.rw, n.category, n.brand, 'off', n.period, n.num, t.den, NULL FROM (
    SELECT r.rw, r.category, r.brand, r.period, sum(r.volume) AS num
    FROM off_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
    GROUP BY r.rw, r.category, r.brand, r.period) n
  LEFT JOIN off_tot t ON {_SAME}""",
    "all": f"""
  SELECT s.rw, s.category, s.brand, 'all', s.period, sum(s.num), sum(s.den),
         max(coalesce(ot.den, 0) + coalesce(ft.den, 0)) FROM (
    SELECT n.rw, n.category, n.brand, n.period, n.num, t.den FROM (
      SELECT r.rw, r.category, r.brand, r.period, sum(r.volume) AS num
      FROM on_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
      GROUP BY r.rw, r.category, r.brand, r.period) n
    LEFT JOIN on_tot t ON {_SAME}
    UNION ALL
    SELECT n.rw, n.category, n.brand, n.period, n.num, t.den FROM (
      SELECT r.rw, r.category, r.brand, r.period, sum(r.volume) AS num
      FROM off_rows r JOIN spec_brand b ON b.category = r.category AND b.brand = r.brand
      GROUP BY r.rw, r.category, r.brand, r.period) n
    LEFT JOIN off_tot t ON {_SAME}) s
  LEFT JOIN on_tot ot ON ot.rw = s.rw AND ot.category = s.category AND ot.period = s.period
  LEFT JOIN off_tot ft ON ft.rw = s.rw AND ft.category = s.category AND ft.period = s.period
  GROUP BY s.rw, s.category, s.brand, s.period""",
}

# Every readable online label as a reporting week, with its prior-year label.
_EVERY_WEEK_CTE = READABLE_LABELS_CTE + f""",
wk AS (SELECT week AS W, {prior_label("week")} AS P FROM readable)
"""


def channel_sql(channels=("platforms", "up_other", "up", "off", "all"), other_prior_total="prior",
                combined_total="present", every_week: bool = False) -> str:
    """Reference statement for the channel shares of tracked brands.

    ``every_week`` reports every readable online label instead of the latest
    one and adds the reporting week as column ``week``.
    """
    parts = "\n  UNION ALL\n".join(_CHANNELS[c] for c in channels)
    all_den = "mkt" if combined_total == "market" else "den"
    prior_den = "CASE WHEN c.channel = 'up_other' THEN c.den ELSE p.den END" \
        if other_prior_total == "current" else "p.den"
    weeks = _EVERY_WEEK_CTE if every_week else REPORTING_WEEK_CTE
    week_col = ", c.rw AS week" if every_week else ""
    return f"""
WITH {weeks}, {_INPUTS},
parts(rw, category, brand, channel, period, num, den, mkt) AS ({parts}),
shares AS (
  SELECT rw, category, brand, channel, period, num,
         CASE WHEN channel = 'all' THEN {all_den} ELSE den END AS den FROM parts)
SELECT c.category, c.brand, c.channel,
       CAST(c.num AS DOUBLE) / NULLIF(CAST(c.den AS DOUBLE), 0) AS share,
       CAST(c.num AS DOUBLE) / NULLIF(CAST(c.den AS DOUBLE), 0)
         - CAST(p.num AS DOUBLE) / NULLIF(CAST({prior_den} AS DOUBLE), 0) AS share_yoy{week_col}
FROM shares c JOIN shares p
  ON c.rw = p.rw AND c.category = p.category AND c.brand = p.brand AND c.channel = p.channel
 AND c.period = 'W' AND p.period = 'P'
"""


CHANNEL_REPORT_SQL = channel_sql()
SHARE_HISTORY_SQL = channel_sql(every_week=True)
PLATFORM_SHARE_SQL = channel_sql(("platforms",))
OTHER_PLATFORM_SHARE_SQL = channel_sql(("up_other",))
OTHER_PLATFORM_SHARE_CURRENT_TOTAL_SQL = channel_sql(("up_other",), other_prior_total="current")
ONLINE_SHARE_SQL = channel_sql(("up",))
OFFLINE_SHARE_SQL = channel_sql(("off",))
COMBINED_SHARE_SQL = channel_sql(("all",))
COMBINED_SHARE_MARKET_TOTAL_SQL = channel_sql(("all",), combined_total="market")

YOY_CHANGE_SQL = f"""
WITH {REPORTING_WEEK_CTE},
rows AS (
  SELECT o.category, o.brand, o.volume, CASE WHEN o.week = wk.W THEN 'W' ELSE 'P' END AS period
  FROM online_weekly o, wk WHERE o.week IN (wk.W, wk.P)
),
tot AS (SELECT category, period, sum(volume) AS den FROM rows GROUP BY category, period),
num AS (SELECT category, brand, period, sum(volume) AS num FROM rows
        WHERE category IS NOT NULL AND brand IS NOT NULL GROUP BY category, brand, period),
shares AS (SELECT n.*, CAST(n.num AS DOUBLE) / NULLIF(CAST(t.den AS DOUBLE), 0) AS share
           FROM num n LEFT JOIN tot t ON t.category = n.category AND t.period = n.period)
SELECT c.category, c.brand, c.share, c.share - p.share AS share_yoy
FROM shares c JOIN shares p ON c.category = p.category AND c.brand = p.brand
 AND c.period = 'W' AND p.period = 'P'
"""
