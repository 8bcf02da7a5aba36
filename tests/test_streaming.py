"""Streams emit each key once over micro-batches and restarts."""

import os

from pyspark.sql import functions as F

from auditflow.sources.events import flatten_log
from auditflow.streaming import streams
from tests.golden import GOLDEN, golden_events


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        golden_events(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"in{i}"))


def land(spark, source, folder, i):
    """Move one prepared file into the watched folder (a new arrival)."""
    src = os.path.join(source, f"in{i}")
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.rename(os.path.join(src, name), os.path.join(folder, f"part-{i}.parquet"))


def run(stream, out, ckpt, complete=False):
    (streams.keep_latest if complete else streams.append_to_table)(stream, out, ckpt).awaitTermination()


def test_restarts_emit_each_key_once(spark, scratch):
    source, watched = os.path.join(scratch, "prep"), os.path.join(scratch, "events")
    os.makedirs(watched)
    # The second batch repeats documents of the first (re-delivery) and adds new ones.
    write_batches(spark, source, [GOLDEN[:6], GOLDEN[3:11], GOLDEN[8:]])
    outs = {k: (os.path.join(scratch, k), os.path.join(scratch, k + "-ckpt")) for k in ["hosts", "actions", "hits", "cat"]}
    for i in range(3):
        land(spark, source, watched, i)
        raw = streams.read_event_stream(spark, watched, max_files_per_trigger=1)
        run(streams.stream_host_inventory(raw), *outs["hosts"])
        run(streams.stream_new_actions(raw), *outs["actions"])
        run(streams.stream_hits_per_index(raw), *outs["hits"], complete=True)
        valid, _rejected = streams.action_stream(raw)
        run(streams.stream_action_catalog(valid), *outs["cat"])

    hosts = spark.read.parquet(outs["hosts"][0])
    assert sorted(r.host for r in hosts.collect()) == ["h1", "h2", "h5"]
    actions = spark.read.parquet(outs["actions"][0])
    assert actions.count() == actions.select("host", "short_message").distinct().count() == 8
    hits = {r.index_name: r.events for r in spark.read.parquet(outs["hits"][0]).collect()}
    assert hits == {"a": 4, "b": 5, "c": 2}
    cat = spark.read.parquet(outs["cat"][0])
    assert sorted(r.action_key for r in cat.collect()) == ["", "logon ok", "no dot", 'said "hi", left']


def test_stream_rows_come_from_one_row(spark, scratch):
    watched = os.path.join(scratch, "events")
    golden_events(spark).write.parquet(watched)
    raw = streams.read_event_stream(spark, watched)
    out, ckpt = os.path.join(scratch, "o"), os.path.join(scratch, "c")
    run(streams.stream_new_actions(raw), out, ckpt)
    emitted = spark.read.parquet(out)
    log = flatten_log(golden_events(spark)).select("index_name", "seq", F.coalesce("message", F.lit("")).alias("message"))
    assert emitted.join(log, ["index_name", "seq", "message"], "left_anti").count() == 0


def test_activity_report_is_right_after_every_batch(spark, scratch, monkeypatch):
    # Every second micro-batch writes the whole report, so both kinds are read.
    monkeypatch.setattr(streams, "WHOLE_EVERY", 2)
    source, watched = os.path.join(scratch, "prep"), os.path.join(scratch, "events")
    os.makedirs(watched)
    # The earliest documents come last, and some come again.
    batches = [GOLDEN[9:], GOLDEN[5:11], GOLDEN[2:7], GOLDEN[2:4], GOLDEN[:6]]
    write_batches(spark, source, batches)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i in range(len(batches)):
        land(spark, source, watched, i)
        report = streams.stream_activity_report(streams.read_event_stream(spark, watched))
        streams.keep_updated(report, out, ckpt, streams.ACTION).awaitTermination()
        arrived = golden_events(spark, sorted({row for b in batches[: i + 1] for row in b}, key=lambda row: row[0]))
        expected = streams.stream_activity_report(arrived)
        found = streams.read_updated(spark, out, report.schema, streams.ACTION)
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    logon = found.where("host = 'h1' and short_message = 'Logon ok'").first()
    assert (logon.events, logon.index_name, logon.seq, logon.message) == (3, "a", 1, "Logon ok. id=1")


def test_activity_report_of_no_events_is_empty(spark, scratch):
    watched, out = os.path.join(scratch, "events"), os.path.join(scratch, "out")
    golden_events(spark, []).write.parquet(watched)
    report = streams.stream_activity_report(streams.read_event_stream(spark, watched))
    streams.keep_updated(report, out, os.path.join(scratch, "ckpt"), streams.ACTION).awaitTermination()
    assert streams.read_updated(spark, out, report.schema, streams.ACTION).count() == 0
