import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.functions.weeks import is_canonical, is_readable, prior_year_label, prior_year_week
from shelfshare.operators.weeks import NoReportingWeekError, latest_week_or_fail, resolve_reporting_week


def _labels(spark, labels):
    return spark.createDataFrame([(x,) for x in labels], T.StructType([T.StructField("week", T.StringType())]))


def test_prior_year_week_rules(spark):
    cases = {"16W17": "15W17", "10W05": "09W05", "00W05": "99W05", "15W53": "14W53", "16W9": "15W9",
             "27w19": "26w19", "27W20xyz": "26W20", "junk": None, None: None, " 27W18": None}
    df = _labels(spark, list(cases)).select("week", prior_year_week("week").alias("p"))
    assert {r["week"]: r["p"] for r in df.collect()} == cases


def test_driver_prior_label_agrees():
    assert prior_year_label("00W05") == "99W05"
    assert prior_year_label("27W9") == "26W9"
    assert prior_year_label(" 7W20") == "06W20"
    with pytest.raises(ValueError):
        prior_year_label("x7W20")


def test_readable_and_canonical(spark):
    readable = {"27W20": True, "27W9": True, "27w19": True, "27-16": True, "2027W17": False,
                " 27W18": False, "": False, "未知": False, None: False, "２７Ｗ２０": False}
    df = _labels(spark, list(readable)).select("week", is_readable("week").alias("r"),
                                                 is_canonical("week").alias("c"))
    rows = {r["week"]: (r["r"], r["c"]) for r in df.collect()}
    assert {k: v[0] for k, v in rows.items()} == readable
    assert [k for k, v in rows.items() if v[1]] == ["27W20"]


def test_latest_week_is_numeric_and_ignores_junk(spark):
    df = _labels(spark, ["16W9", "16W10", "15W52", "junk", None])
    assert resolve_reporting_week(df) == "16W10"
    # Two-digit years are not given a century.
    assert resolve_reporting_week(_labels(spark, ["01W44", "99W52", "00W01"])) == "99W52"


def test_latest_week_prefers_canonical_label_on_ties(spark):
    assert resolve_reporting_week(_labels(spark, ["27w20", "27-20", "27W20", "27W19"])) == "27W20"


def test_no_readable_week_fails_clearly(spark):
    with pytest.raises(NoReportingWeekError):
        resolve_reporting_week(_labels(spark, ["junk", None]))
    with pytest.raises(NoReportingWeekError):
        resolve_reporting_week(_labels(spark, []))
    with pytest.raises(Exception, match="no readable week label"):
        latest_week_or_fail(_labels(spark, ["junk"])).collect()


def test_empty_prior_week_gives_empty_shares(spark):
    from shelfshare.operators import models, shares
    from shelfshare.operators.weeks import Periods
    from tests.golden import ROWS, SPEC, feeds
    online, offline = feeds(spark, [r for r in ROWS if r[1] != "15W18"])
    periods = Periods.single(spark, "16W18")
    assert shares.channel_report(spark, online, offline, [SPEC], periods).count() == 0
    assert models.online_model_report(spark, online, [SPEC], periods).count() == 5
    assert F is not None
