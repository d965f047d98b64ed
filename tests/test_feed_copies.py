"""Re-delivered movements: copies go, everything else stays, and few rows move for it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardledger.operators.analytics import SAME_POST, double_post_candidates
from cardledger.plans.ledger import LISTED_ONLY, Ledger
from cardledger.sources.tables import mostly_among, mostly_repeated, repeated_marks, with_copies_counted, without_copies
from tests.feeds import worked_example


def test_only_copies_are_dropped(spark):
    once = spark.range(5000).selectExpr("if(id = 7, null, id) as seq", "if(id % 3 = 0, null, concat('m', id)) as description")
    changed = spark.createDataFrame([(11, "same number, other text"), (None, None)], once.schema)
    feed = once.union(once.filter("seq % 10 = 1 or seq is null")).union(changed)
    marks = repeated_marks(feed)
    got = without_copies(feed, marks)
    assert sorted(map(str, got.collect())) == sorted(map(str, feed.distinct().collect()))
    assert got.count() == 5002
    assert marks.agg(F.sum(F.bit_count("_marks"))).first()[0] <= 501


def test_billing_stores_no_texts_of_movements(spark):
    tables = worked_example().tables(spark)
    lean, full = Ledger(tables), Ledger(tables)
    assert full.listed.select("description", "reference").count() == lean.assigned.count() > 0
    assert not set(LISTED_ONLY) & set(lean.assigned.columns)
    assert sorted(map(str, full.assigned.collect())) == sorted(map(str, lean.assigned.collect()))


def test_rows_of_few_keys_are_picked_without_a_shuffle(spark):
    rows = spark.range(20_000).selectExpr("id as seq", "concat('card-', id % 5000) as card_code")
    wanted = spark.createDataFrame([("card-7",), ("card-4999",), ("card-none",)], "card_code string")
    left = mostly_among(rows, "card_code", wanted)
    assert left.columns == rows.columns
    assert left.filter("card_code in ('card-7', 'card-4999')").count() == 8
    assert left.count() < 100


def test_copies_are_counted(spark):
    once = spark.range(5000).selectExpr("id as seq", "if(id % 3 = 0, null, concat('m', id)) as description")
    feed = once.union(once.filter("seq % 10 = 1")).union(once.filter("seq = 1"))
    got = with_copies_counted(feed, repeated_marks(feed))
    want = feed.groupBy("seq", "description").agg(F.count("*").alias("_rows"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_rows_that_repeat_are_picked(spark):
    rows = spark.range(20_000).selectExpr("id as seq", "if(id < 4, null, concat('r', greatest(id, 10))) as reference", "1.5 as amount")
    left = mostly_repeated(rows, ["reference", "amount"], rows)
    assert left.columns == rows.columns
    assert {r.seq for r in left.filter("seq <= 10").collect()} == set(range(11))
    assert left.count() < 100


def test_double_posts_resolve_few_other_movements(spark):
    feed = worked_example()
    for n in range(50):
        feed.movement(dt.date(2023, 2, 21), "M1", "Compra", 5, reference=f"r{n // 2 if n < 4 else n}")
    led = Ledger(feed.tables(spark))
    few = led.alike(SAME_POST)
    assert few.count() < 12 < led.resolved.count()
    assert sorted(map(str, double_post_candidates(few).collect())) == sorted(map(str, double_post_candidates(led.resolved).collect()))
    assert double_post_candidates(few).count() == 2
