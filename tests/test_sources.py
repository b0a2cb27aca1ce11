import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfshare.operators.weeks import Periods
from shelfshare.plans import publish
from shelfshare.sources import JdbcReportingTable, MissingColumnError, ParquetReportingTable, conform_online
from shelfshare.sources.feeds import split_unreadable_weeks, tag_source
from shelfshare.sources.schemas import MART_SCHEMA
from shelfshare.sources.sink import ConcurrentChangeError
from shelfshare.sources.versions import TableVersions
from shelfshare.spec import ReportSpec
from tests.golden import SPEC, feeds


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("27W20", "AC", "A", 1)], "week string, category string, brand string, volume long")
    with pytest.raises(MissingColumnError, match="model"):
        conform_online(df)


def test_extra_columns_allowed_and_fractional_volume_rejected(spark):
    schema = ("week string, category string, brand string, model string, ec string, volume double, "
              "amount decimal(18,2), extra int")
    ok = spark.createDataFrame([("27W20", "AC", "A", "m", "P1", 3.0, Decimal("1.50"), 1)], schema)
    assert conform_online(ok).collect()[0]["volume"] == 3
    bad = spark.createDataFrame([("27W20", "AC", "A", "m", "P1", 2.5, Decimal("1.50"), 1)], schema)
    with pytest.raises(Exception, match="volume"):
        conform_online(bad).collect()


def test_text_survives_byte_for_byte(spark):
    # Full-width and padded names are made up for the test.
    schema = "week string, category string, brand string, model string, ec string, volume long, amount decimal(18,2)"
    names = ["Ｎｏｒｖａｎｅ", "Norvane ", " norvane", "空调"]
    df = spark.createDataFrame([("27W20", "空调", n, n, "", 1, Decimal("1.00")) for n in names], schema)
    assert sorted(r["brand"] for r in conform_online(df).collect()) == sorted(names)


def test_quarantine_split(spark):
    online, offline = feeds(spark)
    sales = tag_source(online, "online")
    odd = spark.createDataFrame([(None,), ("2027W17",)], "week string")
    bad = tag_source(conform_online(odd.selectExpr(
        "week", "'AC' category", "'A' brand", "'m' model", "'P1' ec", "1L volume",
        "cast(1 as decimal(18,2)) amount")), "online")
    passed, quarantined = split_unreadable_weeks(sales.unionByName(bad))
    assert passed.count() == sales.count()
    got = {(r["week"], r["reason"]) for r in quarantined.collect()}
    assert got == {(None, "null"), ("2027W17", "unreadable")}


def test_parquet_table_append_twice_then_replace(spark, scratch):
    online, offline = feeds(spark)
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    assert table.read(spark).count() == 0
    publish.publish_week(spark, online, offline, [SPEC], table)
    publish.publish_week(spark, online, offline, [SPEC], table)
    assert table.read(spark).count() == 28
    replaced = publish.publish_week_replace(spark, online, offline, [SPEC], table)
    assert replaced.count() == 14
    assert table.read(spark).count() == 14


def test_replace_leaves_other_weeks(spark, scratch):
    online, offline = feeds(spark)
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    publish.publish_week(spark, online, offline, [SPEC], table, week="16W17")
    before = table.read(spark).where("date = '16W17'").count()
    publish.publish_week_replace(spark, online, offline, [SPEC], table)
    assert table.read(spark).where("date = '16W17'").count() == before
    assert table.read(spark).where("date = '16W18'").count() == 14


def mart(spark, week, lines, sales=0):
    """Made-up rows of the reporting table."""
    rows = [(0, "AC", "A", "0", week, line, "", "", 0, 0, 0.0, 0.5, None, "", sales) for line in lines]
    return spark.createDataFrame(rows, MART_SCHEMA)


def stored(spark, table):
    return sorted((r["date"], r["line"], r["sales"]) for r in table.read(spark).collect())


@pytest.mark.parametrize("step", ["data", "draft", "switch", "after"])
def test_a_stop_at_any_point_leaves_the_old_or_the_new_table(spark, scratch, monkeypatch, step):
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    table.append(mart(spark, "27W19", ["up", "off"]).unionByName(mart(spark, "27W20", ["up", "off"])))
    old = stored(spark, table)

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    with monkeypatch.context() as patch:
        if step == "data":  # some week folders are written, the write is not
            patch.setattr(TableVersions, "subfolders", stop)
        elif step == "draft":
            patch.setattr(TableVersions, "latest", lambda self, real=TableVersions.latest, calls=[]: (
                stop() if calls else calls.append(1) or real(self)))
        elif step == "switch":
            patch.setattr(TableVersions, "_switch", stop)
        else:
            patch.setattr(TableVersions, "_switch", lambda *a, real=TableVersions._switch: real(*a) and stop())
        with pytest.raises(Stop):
            table.replace(mart(spark, "27W19", ["up"], 1).unionByName(mart(spark, "27W20", ["up"], 1)))
    new = [("27W19", "off", 0), ("27W19", "up", 1), ("27W20", "off", 0), ("27W20", "up", 1)]
    assert stored(spark, table) == (new if step == "after" else old)
    table.replace(mart(spark, "27W19", ["up"], 1).unionByName(mart(spark, "27W20", ["up"], 1)))
    assert stored(spark, table) == new


def test_writers_at_the_same_time_lose_nothing(spark, scratch, monkeypatch):
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    table.append(mart(spark, "27W19", ["up"]))
    switch = TableVersions._switch

    def meanwhile(rows):
        """Another writer appends ``rows`` just before the first switch."""
        def late(*args):
            monkeypatch.setattr(TableVersions, "_switch", switch)
            table.append(rows)
            return switch(*args)
        monkeypatch.setattr(TableVersions, "_switch", late)

    meanwhile(mart(spark, "27W18", ["up"]))
    table.append(mart(spark, "27W20", ["up"]))
    meanwhile(mart(spark, "27W17", ["up"]))
    table.replace(mart(spark, "27W20", ["up"], 1))
    assert stored(spark, table) == [("27W17", "up", 0), ("27W18", "up", 0), ("27W19", "up", 0), ("27W20", "up", 1)]
    meanwhile(mart(spark, "27W20", ["off"]))
    with pytest.raises(ConcurrentChangeError):
        table.replace(mart(spark, "27W20", ["up"], 2))
    assert ("27W20", "off", 0) in stored(spark, table) and ("27W20", "up", 1) in stored(spark, table)


def test_rows_without_a_week_are_stored_and_replaced(spark, scratch):
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    odd = mart(spark, "27 W=2/0", ["up"]).unionByName(mart(spark, None, ["up"]))
    table.append(odd)
    table.replace(odd.where("date IS NOT NULL"))
    table.replace(odd)
    assert sorted(table.read(spark).collect(), key=str) == sorted(odd.collect(), key=str)


def test_publish_from_catalog_tables(spark, scratch):
    other = ReportSpec("TV", ("A",), ("P1",), top_n=3, write_time=1)
    specs = [SPEC, other]
    spark.sql(f"CREATE DATABASE sales_test LOCATION '{scratch}/db'")
    for name, feed in zip(("online", "stores"), feeds(spark)):
        extra = feed.withColumn("added", F.lit(1)).select("added", *reversed(feed.columns))
        extra.write.option("path", os.path.join(scratch, name)).saveAsTable(f"sales_test.{name}")
    try:
        table = ParquetReportingTable(os.path.join(scratch, "mart"))
        table.append(mart(spark, "16W01", ["up"]))
        by_name = publish.publish_week_from_catalog(
            spark, "sales_test.online", "sales_test.stores", specs, table, view_name="catalog_models")
        assert table.read(spark).count() == by_name.count() + 1
        direct = publish.publish_week(spark, *feeds(spark), specs, table)
        assert sorted(map(str, by_name.collect())) == sorted(map(str, direct.collect()))
        named = spark.sql("SELECT category, brand, model, brand_rank FROM catalog_models").collect()
        rows = by_name.where("line = 'up_model'").select("category", "brand", "model", "modelRanking").collect()
        assert {r.category for r in named} == {"AC", "TV"} and sorted(map(tuple, named), key=str) == sorted(map(tuple, rows), key=str)
        with pytest.raises(Exception, match="sales_test.*nowhere"):
            publish.publish_week_from_catalog(spark, "sales_test.nowhere", "sales_test.stores", specs, table)
        with pytest.raises(MissingColumnError, match="ec"):
            publish.publish_week_from_catalog(spark, "sales_test.stores", "sales_test.stores", specs, table)
    finally:
        for name in ("online", "stores"):
            spark.sql(f"DROP TABLE sales_test.{name}")  # external: the files stay
        spark.sql("DROP DATABASE sales_test")


def test_online_model_report_by_view_name(spark, scratch):
    online, _ = feeds(spark)
    table = ParquetReportingTable(os.path.join(scratch, "mart"))
    rows = publish.publish_online_model_mart(spark, online, [SPEC], table, view_name="best_models")
    named = spark.sql("SELECT brand, model FROM best_models")
    assert named.count() > 0
    assert sorted(named.collect(), key=str) == sorted(rows.select("brand", "model").collect(), key=str)


def test_jdbc_errors_reach_the_caller(spark):
    online, offline = feeds(spark)
    sink = JdbcReportingTable("jdbc:nosuchdriver://nowhere/db", "weekly_report", {"user": "u"})
    with pytest.raises(Exception):
        publish.publish_week(spark, online, offline, [SPEC], sink)
    with pytest.raises(NotImplementedError):
        sink.replace(spark.createDataFrame([], T.StructType([])))


def test_history_periods_cover_every_readable_week(spark):
    online, _ = feeds(spark)
    weeks = {r["report_week"] for r in Periods.every_readable_week(online).frame.collect()}
    assert weeks == {"16W18", "16W17", "15W52", "15W18"}
