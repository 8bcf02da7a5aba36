"""The five audit jobs as DataFrame functions.

Each takes the flat log of the indices to process (already pruned to the
pending ones) plus what earlier runs reported, and returns its report rows.
Sinks are applied by the caller or by ``plans.incremental``.

Plan shape of ``unique_actions`` (the flagship): pruned scan with the account
predicate pushed into Parquet -> map-side top-1 per (host, short_message) ->
one shuffle on that key -> final top-1 -> anti join with the known keys,
which adaptive execution broadcasts when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.text import action_key, first_sentence, host_line
from auditflow.operators.dedup import first_index_of, first_index_rows, first_rows
from auditflow.operators.filters import account_actions, require_fields, term_filter
from auditflow.operators.joins import exclude_known
from auditflow.sources.events import documents

ACTION_KEY = ["host", "short_message"]
REPORT_COLUMNS = ["host", "user_name", "index_name", "short_message", "message", "seq"]


def host_inventory(log: DataFrame, account: str = "sa") -> tuple[DataFrame, DataFrame]:
    """Hosts on which the account was active, each with its first event.

    Returns (hosts, rejected); rejected rows lack a host name and carry a
    ``reason``.  Case and domain variants of a host are different hosts.
    """
    rows = term_filter(log, account)
    valid, rejected = require_fields(rows, ("host",))
    hosts = first_rows(valid, ["host"]).select(
        "host", F.lit(account).alias("user_name"), "index_name", "seq", "ts"
    )
    return hosts, rejected.select("index_name", "seq", "reason")


def new_action_events(log: DataFrame, known: DataFrame | None = None, account: str = "sa") -> DataFrame:
    """Every event of each new (host, short message) from the first index that
    contains it; repeats inside that index all stay."""
    actions = account_actions(log, account)
    first = first_index_of(documents(actions, ACTION_KEY), ACTION_KEY)
    if known is not None:
        first = exclude_known(first, known, ACTION_KEY)
    return first_index_rows(actions, ACTION_KEY, first=first, columns=REPORT_COLUMNS).select(*REPORT_COLUMNS)


def unique_actions(log: DataFrame, known: DataFrame | None = None, account: str = "sa") -> DataFrame:
    """One row per (host, short message) not reported before: its first event."""
    firsts = first_rows(account_actions(log, account), ACTION_KEY)
    if known is not None:
        firsts = exclude_known(firsts, known, ACTION_KEY)
    return firsts.select(*REPORT_COLUMNS)


def unique_actions_per_index(log: DataFrame, known: DataFrame | None = None, account: str = "sa") -> DataFrame:
    """One row per (index, host, short message) whose action earlier runs did
    not report; indices processed together do not see each other's keys."""
    firsts = first_rows(account_actions(log, account), ["index_name", *ACTION_KEY], ["seq"])
    if known is not None:
        firsts = exclude_known(firsts, known, ACTION_KEY)
    return firsts.select(*REPORT_COLUMNS)


def action_catalog(
    log: DataFrame, known: DataFrame | None = None, account: str = "sa", label: str = "collector-01"
) -> tuple[DataFrame, DataFrame]:
    """Case-insensitive catalogue: one example event per action key, over all
    hosts, keeping its original spelling.  Rows without host or message are
    quarantined.  ``known`` holds action keys reported before.

    Returns (catalog, rejected).
    """
    rows = term_filter(log, account)
    valid, rejected = require_fields(rows, ("host", "message"))
    keyed = valid.withColumn("short_message", first_sentence("message")).withColumn(
        "action_key", action_key("short_message")
    )
    firsts = first_rows(keyed, ["action_key"])
    if known is not None:
        firsts = exclude_known(firsts, known, ["action_key"])
    catalog = firsts.select(F.lit(label).alias("label"), "action_key", *REPORT_COLUMNS)
    return catalog, rejected.select("index_name", "seq", "reason")


RULE = "=" * 50


def host_report_lines(hosts: DataFrame, account: str = "sa", order: Sequence[str] = ("index_name", "seq")) -> DataFrame:
    """The host report as numbered text lines: title, rule, blank, one line
    per host in order of its first event (``order``), blank, rule, total.

    The report is one text file, so its body is numbered in one ordered
    window; it has one row per distinct host, a bounded list.
    """
    spark = hosts.sparkSession
    body = hosts.select(
        (F.row_number().over(Window.orderBy(*order)) + 3).cast("int").alias("line_no"),
        host_line("host", F.lit(account)).alias("value"),
    )
    head = spark.createDataFrame(
        [(1, f"Отчет по пользователям {account}"), (2, RULE), (3, "")], "line_no int, value string"
    )
    n = hosts.agg(F.count("*").alias("n"))
    tail = n.select(
        F.explode(
            F.array(
                F.struct((F.col("n") + 4).cast("int").alias("line_no"), F.lit("").alias("value")),
                F.struct((F.col("n") + 5).cast("int").alias("line_no"), F.lit(RULE).alias("value")),
                F.struct(
                    (F.col("n") + 6).cast("int").alias("line_no"),
                    F.concat(F.lit("Всего найдено уникальных хостов: "), F.col("n").cast("string")).alias("value"),
                ),
            )
        ).alias("line")
    ).select("line.*")
    return head.unionByName(body).unionByName(tail)


JOBS = {
    "new_action_events": new_action_events,
    "unique_actions": unique_actions,
    "unique_actions_per_index": unique_actions_per_index,
}
