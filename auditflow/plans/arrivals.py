"""Loads by arrival day: a store and a report kept right as events come in.

Documents may arrive days after their event, and again.  Each load takes what
arrived on one day.  The store files new documents by index and load; the report
keeps the first event of every action among all that have arrived so far, and
is corrected when an earlier one comes late.  A load that is repeated replaces
what it wrote before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.operators.dedup import first_rows
from auditflow.operators.filters import account_actions
from auditflow.sinks.reports import write_report
from auditflow.sources.events import DOCUMENT_KEY, documents, flatten_log
from auditflow.sources.schemas import EVENT_SCHEMA
from auditflow.sources.state import path_exists

ACTION = ["host", "short_message"]
REPORT_SCHEMA = "host string, short_message string, index_name string, seq bigint, message string, change string, run_date date"


def arrival_days(raw_events: DataFrame) -> list[dt.date]:
    """Days on which events arrived, in order."""
    return sorted(r[0] for r in raw_events.select(F.to_date("ingested_at")).distinct().collect())


def arrived_on(raw_events: DataFrame, day: dt.date) -> DataFrame:
    """Events of one arrival day, as a range of times that the scan can skip by."""
    start = F.lit(day.isoformat()).cast("timestamp_ntz")
    end = F.lit((day + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return raw_events.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))


def load_events(raw_events: DataFrame, day: dt.date, store: str) -> None:
    """Add the documents that first arrived on ``day`` to the store, in folders
    by index and load.  Only the indices that received something are read, and
    no file of an earlier load is written again."""
    spark = raw_events.sparkSession
    new = documents(arrived_on(raw_events, day))
    if path_exists(spark, store):
        indices = [r[0] for r in new.select("index_name").distinct().collect()]
        earlier = read_store(spark, store).where(F.col("index_name").isin(indices) & (F.col("load_date") < F.lit(day)))
        new = new.join(earlier.select(*DOCUMENT_KEY), DOCUMENT_KEY, "left_anti")
    write_report(new.withColumn("load_date", F.lit(day)), store, ["index_name", "load_date"])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Stored documents with the day of the load that added them."""
    schema = T.StructType([*EVENT_SCHEMA.fields, T.StructField("load_date", T.DateType())])
    return spark.read.schema(schema).parquet(store)


def correct_report(raw_events: DataFrame, day: dt.date, report: str, account: str = "sa") -> None:
    """Write the action report as it stands after the arrivals of ``day``.

    Each load has a folder with the whole report; ``change`` marks the rows that
    it 'added' or 'corrected'.  The load reads its own day's events and the last
    earlier report, nothing else.
    """
    spark = raw_events.sparkSession
    columns = [*ACTION, "index_name", "seq", "message"]
    found = first_rows(account_actions(flatten_log(arrived_on(raw_events, day)), account), ACTION).select(*columns, F.lit(1).alias("is_new"))
    if path_exists(spark, report):
        earlier = read_corrections(spark, report).where(F.col("run_date") < F.lit(day))
        last = earlier.agg(F.max("run_date")).first()[0]
        found = found.unionByName(earlier.where(F.col("run_date") == F.lit(last)).select(*columns, F.lit(0).alias("is_new")))
    # At most two rows per action meet here.
    every = Window.partitionBy(*ACTION)
    ranked = found.withColumn("known", F.min("is_new").over(every) == 0).withColumn(
        "place", F.row_number().over(every.orderBy("index_name", "seq", "is_new"))
    )
    change = F.when(F.col("is_new") == 1, F.when(F.col("known"), "corrected").otherwise("added"))
    rows = ranked.where("place = 1").select(*columns, change.alias("change"), F.lit(day).alias("run_date"))
    write_report(rows, report, ["run_date"])


def read_corrections(spark: SparkSession, report: str) -> DataFrame:
    """The report after every load, by ``run_date``."""
    return spark.read.schema(REPORT_SCHEMA).parquet(report)
