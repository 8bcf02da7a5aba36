"""Named queries over a folder of audit tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; the folder
holds ``audit_events``, ``scroll_pages``, ``index_catalog``,
``ledger_lines`` and ``report_history`` as Parquet.  Account 'sa' and the
other parameters have keyword defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditflow.functions.text import action_key, first_sentence, strip_ws
from auditflow.operators import stats
from auditflow.operators.dedup import first_index_rows as _first_index_rows
from auditflow.operators.dedup import first_rows
from auditflow.operators.filters import (
    account_actions,
    account_is,
    code_in,
    fill_defaults as _fill_defaults,
    match_filter as _match_filter,
    must_filter as _must_filter,
    require_fields as _require_fields,
    term_filter as _term_filter,
    with_action_key,
    with_short_message,
)
from auditflow.operators.joins import exclude_known as _exclude_known
from auditflow.operators.reconciliation import reconcile
from auditflow.operators.sketches import frequent_items
from auditflow.plans import jobs
from auditflow.plans.tables import Tables
from auditflow.sources.events import documents
from auditflow.sources.pages import hit_ids, page_faults, parse_pages
from auditflow.sources.pages import unnest_hits as _unnest_hits
from auditflow.sources.state import (
    committed_rows,
    finished_indices,
    history_action_keys,
    inline_names,
    key_columns,
    read_ledger as _read_ledger,
    report_rows,
)

ACCOUNT = "sa"


def _docs(df: DataFrame, *columns: str) -> DataFrame:
    return documents(df, columns).select(*columns)


# ---------------------------------------------------------------- first rows


def first_per_host(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    rows = _fill_defaults(_term_filter(Tables(spark, folder).log(), account), columns=("host",))
    return first_rows(rows, ["host"]).select("host", "user_name", "index_name", "seq", "message")


def first_per_action(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    actions = account_actions(Tables(spark, folder).log(), account)
    return first_rows(actions, ["host", "short_message"]).select(
        "host", "short_message", "user_name", "index_name", "seq", "message"
    )


def first_per_action_per_index(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    actions = account_actions(Tables(spark, folder).log(), account)
    return first_rows(actions, ["index_name", "host", "short_message"], ["seq"]).select(
        "index_name", "host", "short_message", "user_name", "seq", "message"
    )


def first_per_normalized_action(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    actions = with_action_key(account_actions(Tables(spark, folder).log(), account))
    return first_rows(actions, ["action_key"]).select(
        "action_key", "short_message", "host", "user_name", "index_name", "seq", "message"
    )


def first_index_rows(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    actions = account_actions(Tables(spark, folder).log(), account)
    columns = ["index_name", "seq", "host", "short_message", "user_name", "message"]
    return _first_index_rows(actions, columns=columns).select(*columns)


def unique_actions_all_accounts(spark: SparkSession, folder: str) -> DataFrame:
    log = Tables(spark, folder).log().where(F.col("user_name").isNotNull())
    actions = with_short_message(_fill_defaults(log, columns=("host", "message")))
    return first_rows(actions, ["user_name", "host", "short_message"]).select(
        "user_name", "host", "short_message", "index_name", "seq", "message"
    )


def hosts_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return stats.hosts_per_account(Tables(spark, folder).log())


# ------------------------------------------------------------ filters, keys


def term_filter(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    rows = _term_filter(Tables(spark, folder).log(), account)
    return _docs(rows, "index_name", "seq", "host", "user_name", "message")


def match_filter(spark: SparkSession, folder: str, text: str = ACCOUNT) -> DataFrame:
    rows = _match_filter(Tables(spark, folder).log(), text)
    return _docs(rows, "index_name", "seq", "host", "user_name", "message")


def must_filter(
    spark: SparkSession, folder: str, account: str = ACCOUNT, codes: tuple[int, ...] = (18453, 18456)
) -> DataFrame:
    rows = _must_filter(Tables(spark, folder).log(), account_is(account), code_in(codes))
    return _docs(rows, "index_name", "seq", "event_id", "host", "user_name", "message")


def fill_defaults(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    rows = _fill_defaults(_term_filter(Tables(spark, folder).log(), account))
    return _docs(rows, "index_name", "seq", "host", "user_name", "message")


def require_fields(
    spark: SparkSession, folder: str, account: str = ACCOUNT, required: tuple[str, ...] = ("host", "message")
) -> DataFrame:
    """The rejected side; the valid side is ``operators.filters.require_fields``'s first output."""
    _valid, rejected = _require_fields(_term_filter(Tables(spark, folder).log(), account), required)
    return _docs(rejected, "index_name", "seq", "reason")


def exclude_known(spark: SparkSession, folder: str, report: str = "unique_actions", account: str = ACCOUNT) -> DataFrame:
    t = Tables(spark, folder)
    actions = account_actions(t.log(), account)
    known = key_columns(report_rows(t.report_history(), report))
    # Documents first: an aggregation above the join would keep adaptive
    # execution from splitting the partition of a hot key.
    return _exclude_known(documents(actions, ["host", "short_message"]), known).select("index_name", "seq", "host", "short_message")


def message_keys(spark: SparkSession, folder: str) -> DataFrame:
    # Reduced before repeated documents meet, so whole messages are not shuffled.
    short = Tables(spark, folder).log().withColumn("short_message", first_sentence("message"))
    return _docs(short, "index_name", "seq", "short_message").withColumn("action_key", action_key("short_message"))


def flatten_audit_log(spark: SparkSession, folder: str, indices: list[str] | None = None) -> DataFrame:
    return _docs(Tables(spark, folder).log(indices), "index_name", "seq", "host", "user_name", "message", "ts")


def skip_processed(spark: SparkSession, folder: str, ledger: str = "unique_actions") -> DataFrame:
    t = Tables(spark, folder)
    log = t.log(exclude=inline_names(finished_indices(t.ledger_lines(), ledger, distinct=False)))
    return _docs(log, "index_name", "seq", "ts")


def account_name_variants(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.account_name_variants(Tables(spark, folder).log(), account)


# ------------------------------------------------------------- statistics


def count_hosts(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.count_hosts(Tables(spark, folder).log(), account)


def hits_per_index(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    t = Tables(spark, folder)
    return stats.hits_per_index(t.catalog(), t.log(), account)


def hits_per_index_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return stats.hits_per_index_per_account(Tables(spark, folder).log())


def list_indices(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stats.list_indices(t.catalog(), t.log())


def ordered_indices(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ordered_indices(Tables(spark, folder).log())


def index_summary(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.index_summary(Tables(spark, folder).log(), account)


def late_documents(spark: SparkSession, folder: str) -> DataFrame:
    return stats.late_documents(Tables(spark, folder).log())


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return stats.duplicate_documents(Tables(spark, folder).raw_events())


def new_hosts_per_index(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.new_hosts_per_index(Tables(spark, folder).log(), account)


def host_name_variants(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.host_name_variants(Tables(spark, folder).log(), account)


def activity_times(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.activity_times(account_actions(Tables(spark, folder).log(), account))


def actions_per_host(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.actions_per_host(with_action_key(account_actions(Tables(spark, folder).log(), account)))


def action_message_variants(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    log = _term_filter(Tables(spark, folder).log(), account).withColumn("host_name", F.col("host"))
    return stats.action_message_variants(with_short_message(_fill_defaults(log, columns=("message",))))


def top_actions(spark: SparkSession, folder: str, k: int = 20, account: str = ACCOUNT) -> DataFrame:
    return stats.top_actions(with_action_key(account_actions(Tables(spark, folder).log(), account)), k)


def approx_distinct_hosts_per_index(spark: SparkSession, folder: str) -> DataFrame:
    return stats.approx_distinct_hosts_per_index(Tables(spark, folder).log())


def approx_distinct_actions_per_host(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    return stats.approx_distinct_actions_per_host(account_actions(Tables(spark, folder).log(), account))


def approx_action_counts(spark: SparkSession, folder: str, account: str = ACCOUNT, support: float = 0.01) -> DataFrame:
    actions = account_actions(Tables(spark, folder).log(), account)
    return frequent_items(actions, ["host", "short_message"], support)


# ------------------------------------------------------------- job state


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _read_ledger(Tables(spark, folder).ledger_lines())


def _finished_by_report(lines: DataFrame) -> DataFrame:
    # At most one name per index and job: a bounded side, broadcast.
    return F.broadcast(_read_ledger(lines).withColumnRenamed("ledger", "report"))


def history_keys(spark: SparkSession, folder: str, report: str = "unique_actions") -> DataFrame:
    from auditflow.sources.state import history_keys as _history_keys

    return _history_keys(Tables(spark, folder).report_history(), report)


def committed_history_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    committed = t.report_history().join(_finished_by_report(t.ledger_lines()), ["report", "index_name"], "left_semi")
    keys = committed.select(
        "report", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("short_message", F.lit("")).alias("short_message")
    )
    return keys.groupBy("report", "host", "short_message").agg(F.count("*").alias("rows"))


def uncommitted_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    rows = t.report_history().join(_finished_by_report(t.ledger_lines()), ["report", "index_name"], "left_anti")
    return rows.select("report", "row_no", "index_name", "host", "short_message")


def repeated_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    groups = Tables(spark, folder).report_history().groupBy(
        "report", "host", "user_name", "index_name", "short_message", "message"
    )
    return (
        groups.agg(F.count("*").alias("copies"), F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no"))
        .where(F.col("copies") > 1)
        .select("report", "host", "short_message", "index_name", "copies", "first_row_no", "last_row_no")
    )


def report_reconciliation(spark: SparkSession, folder: str, job: str = "unique_actions", account: str = ACCOUNT) -> DataFrame:
    """Actions in a job's finished indices that its report lacks, and reported
    ones that the log does not hold."""
    t = Tables(spark, folder)
    names = inline_names(finished_indices(t.ledger_lines(), job, distinct=False))
    reported = report_rows(t.report_history(), job).where(F.col("index_name").isin(names))
    return reconcile(account_actions(t.log(names), account), key_columns(reported))


def pending_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger, listed indices not finished there, in processing order.
    Each job's pending list is computed on its own (the job names are a
    handful of control values), then the lists are stacked."""
    t = Tables(spark, folder)
    lines = t.ledger_lines()
    names = t.catalog().select("index_name").distinct()
    ledgers = sorted(r[0] for r in lines.select("ledger").distinct().collect())
    parts = [
        names.join(F.broadcast(finished_indices(lines, name)), "index_name", "left_anti").withColumn("ledger", F.lit(name))
        for name in ledgers
    ]
    if not parts:
        return spark.createDataFrame([], "ledger string, index_name string, position int")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    position = F.row_number().over(Window.partitionBy("ledger").orderBy("index_name")).cast("int")
    return stacked.select("ledger", "index_name", position.alias("position"))


def stale_ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    listed = F.broadcast(t.catalog().select(F.col("index_name").alias("listed")).distinct())
    lines = t.ledger_lines().withColumn("name", strip_ws("line"))
    raw_known = lines.join(listed, lines["line"] == listed["listed"], "left_semi")
    rest = lines.join(raw_known.select("ledger", "line_no"), ["ledger", "line_no"], "left_anti")
    tagged = rest.join(listed, rest["name"] == listed["listed"], "left")
    problem = (
        F.when(F.col("name") == "", F.lit("blank"))
        .when(F.col("listed").isNull(), F.lit("unknown"))
        .otherwise(F.lit("padded"))
    )
    return tagged.select("ledger", "line_no", "line", "name", problem.alias("problem"))


# --------------------------------------------------------- exported pages


def unnest_hits(spark: SparkSession, folder: str) -> DataFrame:
    return _unnest_hits(Tables(spark, folder).parsed_pages()).select(
        "scroll_id", "page_no", "position", "index_name", "doc_id", "host", "user_name", "message"
    )


def bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    faults = page_faults(Tables(spark, folder).parsed_pages()).where(F.col("reason").isNotNull())
    return faults.select("scroll_id", "page_no", "index_name", "reason", "body")


def index_status(spark: SparkSession, folder: str) -> DataFrame:
    faults = page_faults(Tables(spark, folder).parsed_pages())
    bad = F.col("reason").isNotNull()
    return (
        faults.groupBy("index_name")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(bad).alias("bad_pages"),
            F.coalesce(F.sum(F.when(~bad, F.size("hits"))), F.lit(0)).cast("bigint").alias("hits"),
        )
        .withColumn("status", F.when(F.col("bad_pages") == 0, F.lit("clean")).otherwise(F.lit("pending")))
    )


def index_coverage(spark: SparkSession, folder: str) -> DataFrame:
    parsed = Tables(spark, folder).parsed_pages()
    sessions = parsed.groupBy("scroll_id").agg(
        F.min("index_name").alias("index_name"),
        F.count_distinct("page_no").alias("pages"),
        F.max(F.when(F.col("parsed"), F.col("declared"))).alias("declared"),
    )
    ids = parsed.where("parsed").select("scroll_id", F.explode(hit_ids()).alias("doc_id"))
    read = ids.groupBy("scroll_id").agg(F.count_distinct("doc_id").alias("hits_read"))
    joined = sessions.join(read, "scroll_id", "left").withColumn("hits_read", F.coalesce("hits_read", F.lit(0)).cast("bigint"))
    # Round half away from zero on exact integers: floor((2000 a + b) / (2 b)) / 10.
    tenths = F.expr("(2000 * hits_read + declared) div (2 * declared)")
    percent = F.when(F.col("declared") > 0, tenths / F.lit(10.0))
    return joined.select("scroll_id", "index_name", "pages", "declared", "hits_read", percent.alias("percent"))


def export_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return stats.export_plan(t.catalog(), t.parsed_pages())


def repeated_pages(spark: SparkSession, folder: str) -> DataFrame:
    parsed = Tables(spark, folder).parsed_pages().where("parsed")
    pages = parsed.select("scroll_id", "page_no", "index_name", hit_ids().alias("ids")).where(
        F.size("ids") > 0
    )
    firsts = pages.groupBy("scroll_id", "ids").agg(F.min("page_no").alias("first_page_no"))
    return (
        pages.join(firsts, ["scroll_id", "ids"])
        .where(F.col("page_no") > F.col("first_page_no"))
        .select("scroll_id", "page_no", "index_name", "first_page_no", F.size("ids").cast("int").alias("hits"))
    )


def union_sources(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    t = Tables(spark, folder)
    columns = ["index_name", "doc_id", "host", "user_name", "message"]
    # Stored copies are identical rows; re-read hits are kept once per (_index, _id).
    stored = _term_filter(t.log(), account).select(*columns).distinct()
    hits = _term_filter(_unnest_hits(t.parsed_pages()), account).select(*columns).dropDuplicates(["index_name", "doc_id"])
    return stored.withColumn("source", F.lit("events")).unionByName(
        hits.withColumn("source", F.lit("pages")), allowMissingColumns=True
    ).select("source", *columns)


def _pending_pages(t: Tables, job: str) -> tuple[DataFrame, DataFrame]:
    """Parsed pages of indices a job has not finished, and its committed
    earlier report rows."""
    names = inline_names(finished_indices(t.ledger_lines(), job, distinct=False))
    committed = report_rows(t.report_history(), job).where(F.col("index_name").isin(names))
    return parse_pages(t.pages().where(~F.col("index_name").isin(names))), committed


def action_first_seen_per_host(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    """Each host's actions in the order in which they first appeared."""
    firsts = first_rows(account_actions(Tables(spark, folder).log(), account), ["host", "short_message"])
    position = F.row_number().over(Window.partitionBy("host").orderBy("index_name", "seq")).cast("bigint")
    return firsts.select("host", position.alias("position"), "short_message", "index_name", "seq", "ts")


def activity_sessions(spark: SparkSession, folder: str, account: str = ACCOUNT, gap_minutes: int = 30) -> DataFrame:
    """Unbroken periods of activity per host: one ends when nothing follows
    within ``gap_minutes``."""
    actions = account_actions(Tables(spark, folder).log(), account)
    return stats.activity_sessions(documents(actions, ["host", "short_message", "ts"]), gap_minutes)


def preceding_accounts(
    spark: SparkSession, folder: str, account: str = ACCOUNT, gap_minutes: int = 30, lookback_minutes: int = 60
) -> DataFrame:
    """Who may stand behind the shared account: other accounts active on a
    host shortly before each period of the account's activity there."""
    return stats.preceding_accounts(Tables(spark, folder).log(), account, gap_minutes, lookback_minutes)


# ------------------------------------------------------------------- jobs


def _job_inputs(t: Tables, job: str) -> tuple[DataFrame, DataFrame]:
    """Pending rows of a job (finished indices never read) and its committed
    earlier report rows."""
    names = inline_names(finished_indices(t.ledger_lines(), job, distinct=False))
    committed = report_rows(t.report_history(), job).where(F.col("index_name").isin(names))
    return t.log(exclude=names), committed


def host_inventory(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    hosts, _rejected = jobs.host_inventory(Tables(spark, folder).log(), account)
    return hosts


def host_inventory_report(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    hosts, _rejected = jobs.host_inventory(Tables(spark, folder).log(), account)
    return jobs.host_report_lines(hosts, account)


def new_action_events(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    log, committed = _job_inputs(Tables(spark, folder), "new_action_events")
    return jobs.new_action_events(log, key_columns(committed), account)


def unique_actions(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    log, committed = _job_inputs(Tables(spark, folder), "unique_actions")
    return jobs.unique_actions(log, key_columns(committed), account)


def unique_actions_per_index(spark: SparkSession, folder: str, account: str = ACCOUNT) -> DataFrame:
    log, committed = _job_inputs(Tables(spark, folder), "unique_actions_per_index")
    return jobs.unique_actions_per_index(log, key_columns(committed), account).select(
        "index_name", "host", "short_message", "user_name", "message", "seq"
    )


def action_catalog(spark: SparkSession, folder: str, account: str = ACCOUNT, label: str = "collector-01") -> DataFrame:
    log, committed = _job_inputs(Tables(spark, folder), "action_catalog")
    catalog, _rejected = jobs.action_catalog(log, history_action_keys(committed), account, label)
    return catalog

