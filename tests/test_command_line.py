"""The commands over made-up events, on the tests' session."""

import json
import os

import pytest

from auditflow.__main__ import main
from auditflow.sources.events import read_events
from auditflow.sources.schemas import PAGE_TABLE_SCHEMA
from tests.golden import GOLDEN, T0, golden_events


def page_rows():
    """The rows of each index as one exported page."""
    for index in "abc":
        hits = [
            {"_index": index, "_id": f"doc{seq:08d}",
             "_source": {"host": {"name": host}, "message": message, "winlog": {"event_data": {"SubjectUserName": user}}}}
            for seq, name, host, user, message in GOLDEN
            if name == index
        ]
        yield f"scroll-{index}", 0, index, T0, json.dumps({"took": 1, "hits": {"total": {"value": len(hits)}, "hits": hits}})


@pytest.mark.parametrize("job", ["unique_actions", "action_catalog"])
def test_run_from_events_and_from_pages(spark, scratch, capsys, job):
    events, pages = os.path.join(scratch, "events"), os.path.join(scratch, "pages")
    golden_events(spark).write.parquet(events)
    spark.createDataFrame(list(page_rows()), PAGE_TABLE_SCHEMA).write.parquet(pages)
    found = []
    for option, path in (("--events", events), ("--pages", pages)):
        command = ["run", job, option, path, "--state", os.path.join(scratch, "state" + option)]
        assert main(command) == 0 and capsys.readouterr().out.split() == ["a", "b", "c"]
        assert main(command) == 0 and capsys.readouterr().out == "nothing to do\n"
        report = spark.read.parquet(os.path.join(scratch, "state" + option, "report")).where("not placeholder")
        columns = [c for c in ("index_name", "host", "short_message") if c in report.columns]
        found.append(sorted(map(tuple, report.select(*columns).collect())))
    assert found[0] == found[1] and found[0]


def test_store_then_audit(spark, scratch, capsys):
    given, store = os.path.join(scratch, "given"), os.path.join(scratch, "store")
    golden_events(spark).write.parquet(given)
    assert main(["store", "--events", given, "--out", store]) == 0
    assert read_events(spark, store).count() == len(GOLDEN)
    assert main(["audit", "--events", store, "--state", os.path.join(scratch, "state")]) == 0
    assert "unique_actions\ta\t4\t0\t3" in capsys.readouterr().out
    assert main(["query", "no_such_query", "--tables", scratch]) == 2


def test_host_inventory_is_replaced_by_every_run(spark, scratch, capsys):
    events, pages = os.path.join(scratch, "events"), os.path.join(scratch, "pages")
    golden_events(spark).write.parquet(events)
    spark.createDataFrame(list(page_rows()), PAGE_TABLE_SCHEMA).write.parquet(pages)
    for option, path in (("--events", events), ("--pages", pages)):
        state = os.path.join(scratch, "state" + option)
        command = ["run", "host_inventory", option, path, "--state", state]
        for _ in range(2):
            assert main(command) == 0 and capsys.readouterr().out.split() == ["a", "b", "c"]
            rows = [spark.read.parquet(os.path.join(state, part)) for part in ("report", "quarantine")]
            assert sorted(r.host for r in rows[0].collect()) == ["h1", "h2", "h5"]
            assert [r.reason for r in rows[1].collect()] == ["host"]
            lines = [r.value for r in spark.read.text(os.path.join(state, "hosts")).collect()]
            assert lines[3:6] == [f"Хост: {h}, Пользователь: sa" for h in ("h1", "h2", "h5")] and lines[-1].endswith(": 3")
        golden_events(spark, GOLDEN[:1]).write.mode("overwrite").parquet(events)
        if option == "--events":  # what the store no longer holds leaves the report
            assert main(command) == 0 and capsys.readouterr().out.split() == ["a"]
            assert [r.host for r in spark.read.parquet(os.path.join(state, "report")).collect()] == ["h1"]


def test_actions_of_an_earlier_csv_report_are_not_repeated(spark, scratch, capsys):
    events, first, second = (os.path.join(scratch, n) for n in ("events", "first", "second"))
    golden_events(spark).write.parquet(events)
    assert main(["run", "unique_actions", "--events", events, "--state", first]) == 0
    assert main(["run", "unique_actions", "--events", events, "--state", second, "--known", os.path.join(first, "csv")]) == 0
    assert spark.read.parquet(os.path.join(first, "report")).where("not placeholder").count() > 0
    assert spark.read.parquet(os.path.join(second, "report")).where("not placeholder").count() == 0
