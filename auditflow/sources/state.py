"""Job state: ledgers of finished indices and earlier action reports.

A ledger is a list of index names, one per line, that may carry padding, CR,
blank lines and repeats.  Reports are read back with every field as text so
'' and 'NA' survive; a null field counts as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditflow.functions.text import action_key, strip_ws
from auditflow.sources.schemas import (
    INDEX_CATALOG_SCHEMA,
    LEDGER_LINES_SCHEMA,
    REPORT_HISTORY_SCHEMA,
)

LEDGER_NAME_SCHEMA = T.StructType([T.StructField("index_name", T.StringType())])


def read_index_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_CATALOG_SCHEMA).parquet(path)


def read_ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_LINES_SCHEMA).parquet(path)


def read_report_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_HISTORY_SCHEMA).parquet(path)


def ledger_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Clean ledger lines into names: stripped as Python's ``str.strip``,
    blanks dropped.  Other columns (such as ``ledger``) are kept."""
    return (
        lines.withColumn("index_name", strip_ws(line_col))
        .where(F.col("index_name") != "")
        .drop(line_col, "line_no")
    )


def read_ledger(lines: DataFrame) -> DataFrame:
    """Distinct (ledger, index_name) over a table of ledger lines."""
    return ledger_names(lines.select("ledger", "line")).distinct()


def finished_indices(lines: DataFrame, ledger: str, distinct: bool = True) -> DataFrame:
    """Finished indices of one job's ledger (``distinct=False`` keeps
    repeats, for callers that inline the names)."""
    names = ledger_names(lines.where(F.col("ledger") == ledger).select("line"))
    return names.distinct() if distinct else names


def read_ledger_text(spark: SparkSession, path: str, distinct: bool = True) -> DataFrame:
    """Finished indices from a ledger written as text lines: stripped,
    blanks dropped, repeats removed (``distinct=False`` keeps them, for a
    join or ``inline_names``).  A ledger that does not exist yet is empty;
    any other read error is raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_NAME_SCHEMA)
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    names = ledger_names(lines)
    return names.distinct() if distinct else names


def inline_names(names: DataFrame) -> list[str]:
    """Distinct index names as a sorted list, to be inlined into a scan's
    predicate.  Repeats are removed before anything is collected, so the list
    is as long as the cluster's list of indices, whatever the input."""
    return sorted(r[0] for r in names.select("index_name").distinct().collect() if r[0] is not None)


def report_rows(history: DataFrame, report: str) -> DataFrame:
    """Rows of one earlier report, committed or not."""
    return history.where(F.col("report") == report)


def committed_rows(history: DataFrame, lines: DataFrame, report: str, ledger: str | None = None) -> DataFrame:
    """Rows of a report whose index is recorded in the job's ledger.  Rows of
    other indices were left by a run that stopped before its ledger write and
    must not count as reported."""
    finished = finished_indices(lines, ledger or report)
    # The ledger holds at most one name per index: a bounded, tiny side.
    return report_rows(history, report).join(F.broadcast(finished), "index_name", "left_semi")


def key_columns(df: DataFrame) -> DataFrame:
    """(host, short_message) of report rows, null read as ''."""
    return df.select(
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("short_message", F.lit("")).alias("short_message"),
    )


def history_keys(history: DataFrame, report: str) -> DataFrame:
    """Distinct (host, short_message) already present in a report."""
    return key_columns(report_rows(history, report)).distinct()


def history_action_keys(rows: DataFrame) -> DataFrame:
    """Case-insensitive action keys of report rows."""
    return rows.select(action_key(F.coalesce("short_message", F.lit(""))).alias("action_key"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
