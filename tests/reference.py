"""Run a job in Spark and its reference SQL in DuckDB over the same Parquet tables."""

import datetime
import decimal
import math

import duckdb

TABLES = ("online_weekly", "offline_weekly", "report_specs", "load_batches")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(float(f"{v:.12g}"), 9)  # sums differ in their last digits
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def pinned(sql: str, week: str) -> str:
    """``sql`` with its reporting week fixed to ``week`` instead of the latest label."""
    from shelfshare.operators.weeks_sql import READABLE_LABELS_CTE, REPORTING_WEEK_CTE, prior_label

    literal = "'" + week.replace("'", "''") + "'"
    fixed = READABLE_LABELS_CTE + f",\nwk AS (SELECT {literal} AS W, {prior_label(literal)} AS P)\n"
    assert REPORTING_WEEK_CTE in sql
    return sql.replace(REPORTING_WEEK_CTE, fixed)


def readable_weeks(data_dir: str) -> list[str]:
    from shelfshare.operators.weeks_sql import READABLE_LABELS_CTE

    _, rows = duck_rows(data_dir, f"WITH {READABLE_LABELS_CTE} SELECT week FROM readable")
    return sorted(r[0] for r in rows)
