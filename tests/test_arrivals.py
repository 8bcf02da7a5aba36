"""Loads by arrival day: repeated loads, late and repeated documents."""

import datetime as dt
import os

from pyspark.sql import functions as F

from auditflow.plans import arrivals
from tests.golden import golden_events

DAYS = [dt.date(2026, 11, d) for d in (1, 2, 3)]

# Made-up events with the day on which each arrived.
EVENTS = [
    (0, (5, "b", "h1", "sa", "Logon. x")), (0, (6, "b", "h1", "bob", "Logon. x")), (0, (5, "b", "h1", "sa", "Logon. x")),
    (1, (9, "a", "h1", "sa", "Logon. early")), (1, (7, "b", None, "sa", "Stop. y")), (1, (5, "b", "h1", "sa", "Logon. x")),
    (2, (2, "a", "h1", "sa", "Logon. earliest")), (2, (8, "b", None, "sa", "Stop. later")),
]


def arrived(spark):
    frames = [golden_events(spark, [row for d, row in EVENTS if d == day]).withColumn("ingested_at", F.lit(f"{DAYS[day]} 10:00:00").cast("timestamp_ntz")) for day in range(3)]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def test_report_is_corrected_by_late_events(spark, scratch):
    raw = arrived(spark)
    assert arrivals.arrival_days(raw) == DAYS
    # A load that is repeated, at once or later, changes nothing.
    for day in (DAYS[0], DAYS[1], DAYS[1], DAYS[2], DAYS[0]):
        arrivals.correct_report(raw, day, scratch)
    rows = arrivals.read_corrections(spark, scratch).collect()
    changes = sorted((r.run_date.day, r.short_message, r.change, r.index_name, r.seq) for r in rows if r.change)
    assert changes == [(1, "Logon", "added", "b", 5), (2, "Logon", "corrected", "a", 9), (2, "Stop", "added", "b", 7), (3, "Logon", "corrected", "a", 2)]
    final = sorted((r.host, r.short_message, r.seq) for r in rows if r.run_date == DAYS[2])
    assert final == [("h1", "Logon", 2), ("Неизвестно", "Stop", 7)]


def test_store_holds_each_document_once(spark, scratch):
    raw = arrived(spark)
    for day in (DAYS[0], DAYS[1], DAYS[1]):
        arrivals.load_events(raw, day, scratch)
    files = {os.path.join(f, n) for f, _, names in os.walk(scratch) for n in names if "index_name=b" in f}
    only_a = raw.where("index_name = 'a'")
    arrivals.load_events(only_a, DAYS[2], scratch)
    assert files == {os.path.join(f, n) for f, _, names in os.walk(scratch) for n in names if "index_name=b" in f}
    stored = arrivals.read_store(spark, scratch)
    found = sorted((r.index_name, r.seq, r.load_date.day) for r in stored.collect())
    assert found == [("a", 2, 3), ("a", 9, 2), ("b", 5, 1), ("b", 6, 1), ("b", 7, 2)]
    # Every column is kept as delivered.
    expected = raw.where("index_name = 'a' or ingested_at < '2026-11-03'").dropDuplicates(["index_name", "seq"]).drop("ingested_at")
    assert stored.drop("load_date", "ingested_at").select(expected.columns).exceptAll(expected).count() == 0
