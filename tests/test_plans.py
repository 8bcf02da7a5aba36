"""Physical plans: pushed filters, pruned reads, no Python in the hot path."""

import os
import re

import pytest

from auditflow.plans import queries
from tests.conftest import data_dir

FOLDER = os.path.join(data_dir(), "sf0.001")


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_account_predicate_reaches_the_scan(spark):
    p = plan(queries.unique_actions(spark, FOLDER))
    assert "PushedFilters: [" in p and "SubjectUserName,sa" in p.replace(" ", "")


def test_nested_read_is_pruned(spark):
    p = plan(queries.term_filter(spark, FOLDER))
    schemas = [line for line in p.split("\n") if "ReadSchema: struct<seq" in line or "ReadSchema: struct<index_name" in line]
    assert schemas
    for schema in schemas:
        assert "level" not in schema and "ip:" not in schema and "IpAddress" not in schema


def test_finished_indices_are_filtered_in_the_scan(spark):
    p = plan(queries.skip_processed(spark, FOLDER))
    assert "Not(In(index_name" in p


def test_first_rows_limit_before_the_shuffle(spark):
    p = optimized(queries.first_per_action(spark, FOLDER))
    assert "WindowGroupLimit" in p


def test_flagship_runs_without_python(spark):
    p = plan(queries.unique_actions(spark, FOLDER))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_partitioned_store_skips_finished_indices(spark, scratch):
    """On an index_name= folder layout the excluded indices become partition
    filters, so their files are never opened."""
    from auditflow.sources.events import flatten_log, read_events
    from auditflow.plans.jobs import unique_actions
    from tests.golden import golden_events

    path = os.path.join(scratch, "events")
    golden_events(spark).write.partitionBy("index_name").parquet(path)
    raw = read_events(spark, path, exclude=["a", "b"])
    df = unique_actions(flatten_log(raw))
    p = plan(df)
    assert "PartitionFilters: [" in p and "NOT index_name" in p.split("PartitionFilters: [")[1].split("]")[0].replace("(", "")
    assert sorted(r.seq for r in df.collect()) == [12, 13]


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_messages_move_once_and_only_with_chosen_documents(spark, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        shown = plan(queries.new_action_events(spark, FOLDER))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", shown)
    assert len(moved) > 2 and sum(bool(re.search(r"\bmessage#", columns)) for columns in moved) == 1
