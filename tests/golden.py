"""The 24-row hand-checked example: brands A-D tracked, X untracked, platforms P1 and P2."""

from decimal import Decimal

from pyspark.sql import types as T

from shelfshare.sources.feeds import conform_offline, conform_online
from shelfshare.spec import ReportSpec

SPEC = ReportSpec(category="AC", brands=("A", "B", "C", "D"), platforms=("P1", "P2"), top_n=2,
                  write_time=1404816601)

# source, week, category, brand, model, ec, volume, amount
ROWS = [
    ("online", "16W18", "AC", "A", "a1", "P1", 30, 3000),
    ("online", "16W18", "AC", "A", "a1", "P2", 10, 1400),
    ("online", "16W18", "AC", "A", "a2", "P3", 10, 2000),
    ("online", "16W18", "AC", "A", "a3", "P1", 10, 500),
    ("online", "16W18", "AC", "B", "m", "P1", 15, 4500),
    ("online", "16W18", "AC", "B", None, None, 5, 250),
    ("online", "16W18", "AC", "C", "c1", "P2", 0, 0),
    ("online", "16W18", "AC", "X", "m", "P1", 45, 9000),
    ("online", "16W18", "AC", "X", "x1", "P2", 75, 7500),
    ("online", "16W18", "TV", "A", "t1", "P1", 999, 9990),
    ("online", "16W17", "AC", "A", "a2", "P1", 50, 10000),
    ("online", "16W17", "AC", "X", "m", "P1", 20, 4000),
    ("online", "15W52", "AC", "A", "a1", "P1", 7, 700),
    ("online", "15W18", "AC", "A", "a1", "P1", 10, 1100),
    ("online", "15W18", "AC", "A", "a2", "P3", 20, 4200),
    ("online", "15W18", "AC", "B", "m", "P1", 20, 6200),
    ("online", "15W18", "AC", "D", "d1", "P2", 30, 900),
    ("online", "15W18", "AC", "X", "x1", "P1", 20, 2200),
    ("offline", "16W19", "AC", "A", "a1", None, 500, 50000),
    ("offline", "16W18", "AC", "A", "a1", None, 60, 7200),
    ("offline", "16W18", "AC", "X", "x1", None, 240, 24000),
    ("offline", "15W18", "AC", "A", "a1", None, 30, 3900),
    ("offline", "15W18", "AC", "B", "m", None, 10, 3300),
    ("offline", "15W18", "AC", "X", "x1", None, 60, 6600),
]

_SCHEMA = T.StructType([
    T.StructField("week", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("ec", T.StringType()),
    T.StructField("volume", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])


def feeds(spark, rows=ROWS):
    def pick(source):
        return [(w, c, b, m, e, v, Decimal(a)) for s, w, c, b, m, e, v, a in rows if s == source]
    online = conform_online(spark.createDataFrame(pick("online"), _SCHEMA))
    offline = conform_offline(spark.createDataFrame(pick("offline"), _SCHEMA).drop("ec"))
    return online, offline
