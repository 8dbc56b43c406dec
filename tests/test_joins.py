"""Joins that spread busy keys: the same rows as a plain join, and no copies for other keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxoffice.operators import deletes, inserts, joins, reports
from boxoffice.schema import  EVENT, empty_tables


@pytest.fixture(scope="module")
def sides(spark):
    # Key 0 holds 700 of 1,000 rows, keys 1 to 30 ten each; one row has no key.
    big = spark.range(1000).select("id", F.when(F.col("id") >= 300, 0).otherwise(F.col("id") % 30 + 1).alias("key"))
    big = big.unionByName(spark.createDataFrame([(5000, None)], "id long, key long"))
    small = spark.createDataFrame([(k, f"{k}{x}") for k in range(0, 60, 2) for x in "ab"] + [(None, "none")], "key long, name string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_a_plain_join(sides, how):
    big, small = sides
    spread = joins.spread_join(big, small, ["key"], how, rows_per_task=50).select("id", "key", "name")
    plain = big.join(small, "key", how).select("id", "key", "name")
    assert spread.exceptAll(plain).isEmpty() and plain.exceptAll(spread).isEmpty()


def test_only_busy_keys_are_copied(sides):
    big, small = sides
    busy = joins.busy_keys(big, ["key"], rows_per_task=50)
    copies = {r["key"]: r["count"] for r in joins.copied(small, busy, ["key"]).groupBy("key").count().collect()}
    assert copies == {k: 2 for k in range(2, 60, 2)} | {0: 2 * 14, None: 1}


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_parts_stay_small(sides, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    big, small = sides
    dealt = joins.join_in_parts(big, small.withColumnRenamed("key", "id"), ["id"], how, 1001)
    plain = big.join(small.withColumnRenamed("key", "id"), "id", how)
    assert dealt.columns == plain.columns
    assert dealt.exceptAll(plain).isEmpty() and plain.exceptAll(dealt).isEmpty()
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 150


@pytest.fixture
def large(spark, monkeypatch):
    """Made-up tickets 1 to 2,000 of one event, large for parts of 50 rows; every second one is cancelled, every tenth has an unknown holder."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    tno = F.col("id") + 1
    return empty_tables(spark).replace(
        event=spark.createDataFrame([("Q100", "a", "b", dt.date(2024, 7, 1), "10:00:00", 5)], EVENT),
        spectator=spark.range(2000).where("id % 10 != 0").select(tno.alias("sno"), F.lit("n").alias("sname"), F.lit("m").alias("semail")),
        ticket=spark.range(2000).select(tno.alias("tno"), F.lit("Q100").alias("ecode"), tno.alias("sno")),
        cancel=spark.range(0, 2000, 2).select(
            tno.alias("tno"), F.lit("Q100").alias("ecode"), tno.alias("sno"), F.lit(dt.datetime(2024, 6, 1)).cast("timestamp_ntz").alias("cdate"), F.lit("me").alias("cuser")
        ),
    )


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_spectators_are_deleted_in_small_parts(spark, large):
    new, out = deletes.delete_spectators(large, spark.range(1, 2001).select(F.col("id").alias("seq"), F.col("id").alias("sno")))
    assert {r["status"]: r["count"] for r in out.groupBy("status").count().collect()} == {"refused": 1000, "applied": 800, "noop": 200}
    assert new.ticket.count() == 1200 and largest_part(new.ticket) < 150


def test_uncancelled_tickets_are_counted_in_small_parts(large):
    # Numbers 2, 4, ... have no cancellation, and all of their holders are known.
    counted = reports.uncancelled_per_event(large, "tno")
    assert counted.first()["n_uncancelled"] == 1000
    assert "REPARTITION_BY_NUM" in counted._jdf.queryExecution().toString()


def test_audited_tickets_are_restored_in_small_parts(large):
    kept = large.replace(ticket=large.ticket.where("tno > 1000"))
    new, out = inserts.restore_audited_tickets(kept)
    assert {(r["status"], r["reason"]): r["count"] for r in out.groupBy("status", "reason").count().collect()} == {
        ("applied", None): 400, ("rejected", "ticket_fk_sno"): 100
    }
    assert new.ticket.count() == 1400


def test_events_are_deleted_in_small_parts(spark, large):
    new, out = deletes.delete_events(large, spark.createDataFrame([(1, "Q100")], "seq long, ecode string"), match="tno", audit_sno=None)
    assert out.select("status", "n_logged", "n_tickets_deleted").first() == ("applied", 1000, 2000)
    assert largest_part(new.cancel.where("cuser = 'admin'")) < 150


def test_reports_by_ticket_number_join_in_small_parts(large):
    assert [r["all_cancelled"] for r in reports.all_tickets_cancelled(large, "tno").collect()] == [False]
    valid = reports.valid_tickets_by_tno(large)
    assert valid.count() == 1000 and largest_part(valid) < 150
    sales = reports.event_sales_summary(large).select("issued", "cancelled", "valid")
    assert sales.first() == (2000, 1000, 1000)
