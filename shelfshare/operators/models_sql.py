"""Reference SQL (DuckDB dialect) for the model reports, written from the formulas.

``model_sql`` builds the statements for either feed.  Rankings use
``row_number`` with the same total order as the operators (units
descending, model ascending, NULLs last in both); shares and prices come
from separate aggregates joined back.
"""

from shelfshare.operators.weeks_sql import READABLE_LABELS_CTE, REPORTING_WEEK_CTE

_ORDER = "units DESC NULLS LAST, model ASC NULLS LAST"


def _groups(table: str, week: str = "wk.W") -> str:
    return f"""
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand, top_n FROM report_specs),
groups AS (
  SELECT s.category, s.brand, s.model, sum(s.volume) AS units, sum(s.amount) AS revenue
  FROM {table} s, wk WHERE s.week = {week} AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.category, s.brand, s.model
),
cat_total AS (SELECT category, sum(units) AS total FROM groups GROUP BY category),
measured AS (
  SELECT g.category, g.brand, g.model, g.units, g.revenue, b.top_n,
         CAST(g.units AS DOUBLE) / NULLIF(CAST(c.total AS DOUBLE), 0) AS model_share,
         CAST(g.revenue AS DOUBLE) / NULLIF(CAST(g.units AS DOUBLE), 0) AS avg_price
  FROM groups g JOIN spec_brand b ON b.category = g.category AND b.brand = g.brand
  JOIN cat_total c ON c.category = g.category
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category, brand ORDER BY {_ORDER}) AS brand_rank
  FROM measured
)"""


def _names(table: str, week: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT category, model, units,
         row_number() OVER (PARTITION BY category ORDER BY {_ORDER}) AS overall_rank
  FROM (SELECT s.category, s.model, sum(s.volume) AS units
        FROM {table} s, wk WHERE s.week = {week} AND s.category IN (SELECT category FROM report_specs)
        GROUP BY s.category, s.model)
)"""


def top_models_sql(table: str) -> str:
    return f"""WITH {REPORTING_WEEK_CTE}, {_groups(table)}
SELECT category, brand, brand_rank, model, CAST(units AS BIGINT) AS units
FROM ranked WHERE brand_rank <= top_n"""


def model_share_sql(table: str) -> str:
    return f"""WITH {REPORTING_WEEK_CTE}, {_groups(table)}
SELECT category, brand, model, CAST(units AS BIGINT) AS units, model_share FROM measured"""


def model_avg_price_sql(table: str) -> str:
    return f"""WITH {REPORTING_WEEK_CTE}, {_groups(table)}
SELECT category, brand, model, CAST(units AS BIGINT) AS units, CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       avg_price FROM measured"""


def online_model_report_sql(rank_week: str | None = None) -> str:
    week = "wk.W" if rank_week is None else f"'{rank_week}'"
    return f"""WITH {REPORTING_WEEK_CTE}, {_groups('online_weekly')}, {_names('online_weekly', week, 'names')}
SELECT r.brand_rank, r.category, r.brand, r.model, r.model_share,
       CASE WHEN r.model IS NOT NULL THEN r.avg_price END AS avg_price, n.overall_rank
FROM ranked r LEFT JOIN names n ON n.category = r.category AND n.model = r.model
WHERE r.brand_rank <= r.top_n"""


def offline_model_report_sql() -> str:
    return f"""WITH {REPORTING_WEEK_CTE}, {_groups('offline_weekly')}
SELECT brand_rank, category, brand, model, model_share,
       CASE WHEN model IS NOT NULL THEN avg_price END AS avg_price
FROM ranked WHERE brand_rank <= top_n"""


TOP_MODELS_SQL = top_models_sql("online_weekly")
TOP_MODELS_OFFLINE_SQL = top_models_sql("offline_weekly")
MODEL_SHARE_SQL = model_share_sql("online_weekly")
MODEL_SHARE_OFFLINE_SQL = model_share_sql("offline_weekly")
MODEL_AVG_PRICE_SQL = model_avg_price_sql("online_weekly")
MODEL_AVG_PRICE_OFFLINE_SQL = model_avg_price_sql("offline_weekly")
ONLINE_MODEL_REPORT_SQL = online_model_report_sql()
ONLINE_MODEL_REPORT_PINNED_RANK_SQL = online_model_report_sql("27W19")
OFFLINE_MODEL_REPORT_SQL = offline_model_report_sql()

OVERALL_MODEL_RANK_SQL = f"""WITH {REPORTING_WEEK_CTE}, {_names('online_weekly', 'wk.W', 'names')}
SELECT category, model, CAST(units AS BIGINT) AS units, overall_rank FROM names"""

TOP_MODELS_ALL_BRANDS_SQL = f"""WITH {REPORTING_WEEK_CTE},
groups AS (
  SELECT s.category, s.brand, s.model, sum(s.volume) AS units
  FROM online_weekly s, wk WHERE s.week = wk.W AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.category, s.brand, s.model
),
cat_total AS (SELECT category, sum(units) AS total FROM groups GROUP BY category),
ranked AS (
  SELECT g.*, row_number() OVER (PARTITION BY g.category, g.brand ORDER BY {_ORDER}) AS brand_rank,
         CAST(g.units AS DOUBLE) / NULLIF(CAST(c.total AS DOUBLE), 0) AS model_share
  FROM groups g JOIN cat_total c ON c.category = g.category WHERE g.brand IS NOT NULL
)
SELECT r.category, r.brand, r.brand_rank, r.model, CAST(r.units AS BIGINT) AS units, r.model_share
FROM ranked r JOIN report_specs p ON p.category = r.category WHERE r.brand_rank <= p.top_n"""

MODEL_RANK_YOY_SQL = f"""WITH {REPORTING_WEEK_CTE}, {_names('online_weekly', 'wk.W', 'now_rank')},
{_names('online_weekly', 'wk.P', 'prior_rank')}
SELECT n.category, n.model, n.overall_rank AS rank_now, p.overall_rank AS rank_prior,
       p.overall_rank - n.overall_rank AS rank_change
FROM now_rank n JOIN prior_rank p ON p.category = n.category AND p.model = n.model"""

# The reporting week's top-n online models of each tracked brand with units, share and price.
TOP_MODEL_MEASURES_SQL = f"""WITH {REPORTING_WEEK_CTE}, {_groups('online_weekly')}
SELECT wk.W AS week, r.category, r.brand, CAST(r.brand_rank AS BIGINT) AS brand_rank, r.model,
       CAST(r.units AS BIGINT) AS units, r.model_share,
       CASE WHEN r.model IS NOT NULL THEN r.avg_price END AS avg_price
FROM ranked r, wk WHERE r.brand_rank <= r.top_n"""

# Tracked brands' top-n online models with their category share now and in the prior-year week.
MODEL_SHARE_YOY_SQL = f"""WITH {REPORTING_WEEK_CTE}, {_groups('online_weekly')},
prior_groups AS (
  SELECT s.category, s.brand, s.model, sum(s.volume) AS units
  FROM online_weekly s, wk WHERE s.week = wk.P AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.category, s.brand, s.model
),
prior_total AS (SELECT category, sum(units) AS total FROM prior_groups GROUP BY category),
prior_share AS (
  SELECT g.category, g.brand, g.model,
         CAST(g.units AS DOUBLE) / NULLIF(CAST(t.total AS DOUBLE), 0) AS prior_model_share
  FROM prior_groups g JOIN prior_total t ON t.category = g.category
)
SELECT r.category, r.brand, CAST(r.brand_rank AS BIGINT) AS brand_rank, r.model, r.model_share,
       p.prior_model_share, r.model_share - p.prior_model_share AS share_yoy
FROM ranked r LEFT JOIN prior_share p
  ON p.category = r.category AND p.brand = r.brand AND p.model IS NOT DISTINCT FROM r.model
WHERE r.brand_rank <= r.top_n"""

# The top-n online models of each tracked brand for every readable week.
MODEL_REPORT_HISTORY_SQL = f"""WITH {READABLE_LABELS_CTE},
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand, top_n FROM report_specs),
groups AS (
  SELECT s.week, s.category, s.brand, s.model, sum(s.volume) AS units, sum(s.amount) AS revenue
  FROM online_weekly s
  WHERE s.week IN (SELECT week FROM readable) AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.week, s.category, s.brand, s.model
),
cat_total AS (SELECT week, category, sum(units) AS total FROM groups GROUP BY week, category),
ranked AS (
  SELECT g.week, g.category, g.brand, g.model, g.units, b.top_n,
         CAST(g.units AS DOUBLE) / NULLIF(CAST(c.total AS DOUBLE), 0) AS model_share,
         CAST(g.revenue AS DOUBLE) / NULLIF(CAST(g.units AS DOUBLE), 0) AS avg_price,
         row_number() OVER (PARTITION BY g.week, g.category, g.brand ORDER BY {_ORDER}) AS brand_rank
  FROM groups g JOIN spec_brand b ON b.category = g.category AND b.brand = g.brand
  JOIN cat_total c ON c.week = g.week AND c.category = g.category
)
SELECT week, category, brand, CAST(brand_rank AS BIGINT) AS brand_rank, model, CAST(units AS BIGINT) AS units,
       model_share, CASE WHEN model IS NOT NULL THEN avg_price END AS avg_price
FROM ranked WHERE brand_rank <= top_n"""


def model_report_history_sql(table: str, with_rank: bool) -> str:
    """Model report of every readable online week: the week, then the report's columns."""
    rank_cte = f""",
names AS (
  SELECT week, category, model,
         row_number() OVER (PARTITION BY week, category ORDER BY {_ORDER}) AS overall_rank
  FROM (SELECT week, category, model, sum(units) AS units FROM groups GROUP BY week, category, model)
)""" if with_rank else ""
    rank_col = ", n.overall_rank" if with_rank else ""
    rank_join = ("LEFT JOIN names n ON n.week = r.week AND n.category = r.category AND n.model = r.model"
                 if with_rank else "")
    return f"""WITH {READABLE_LABELS_CTE},
spec_brand AS (SELECT DISTINCT category, unnest(brands) AS brand, top_n FROM report_specs),
groups AS (
  SELECT s.week, s.category, s.brand, s.model, sum(s.volume) AS units, sum(s.amount) AS revenue
  FROM {table} s
  WHERE s.week IN (SELECT week FROM readable) AND s.category IN (SELECT category FROM report_specs)
  GROUP BY s.week, s.category, s.brand, s.model
),
cat_total AS (SELECT week, category, sum(units) AS total FROM groups GROUP BY week, category),
ranked AS (
  SELECT g.week, g.category, g.brand, g.model, b.top_n,
         CAST(g.units AS DOUBLE) / NULLIF(CAST(c.total AS DOUBLE), 0) AS model_share,
         CAST(g.revenue AS DOUBLE) / NULLIF(CAST(g.units AS DOUBLE), 0) AS avg_price,
         row_number() OVER (PARTITION BY g.week, g.category, g.brand ORDER BY {_ORDER}) AS brand_rank
  FROM groups g JOIN spec_brand b ON b.category = g.category AND b.brand = g.brand
  JOIN cat_total c ON c.week = g.week AND c.category = g.category
){rank_cte}
SELECT r.week, r.brand_rank, r.category, r.brand, r.model, r.model_share,
       CASE WHEN r.model IS NOT NULL THEN r.avg_price END AS avg_price{rank_col}
FROM ranked r {rank_join}
WHERE r.brand_rank <= r.top_n"""
