"""Counts, coverage and approximate statistics.

Exact distinct counts use Spark's two-phase distinct aggregation, which
combines on the map side, so a host holding a third of the rows never puts
those rows into one task.  The approximate forms keep a fixed-size sketch per
group (HyperLogLog++ or a count-min-style sampled frequency pass).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditflow.functions.text import first_sentence, tokens
from auditflow.operators.filters import account_is
from auditflow.sources.events import documents
from auditflow.sources.pages import hit_ids


def count_hosts(log: DataFrame, account: str = "sa") -> DataFrame:
    """Exact number of distinct host names of the account; 0 for no match."""
    rows = log.where(account_is(account) & F.col("host").isNotNull())
    return rows.agg(F.count_distinct("host").alias("hosts"))


def documents_per_index(log: DataFrame, condition=None) -> DataFrame:
    """Distinct documents per index, optionally only those meeting ``condition``."""
    rows = log if condition is None else log.where(condition)
    return rows.groupBy("index_name").agg(F.count_distinct("seq").alias("documents"))


def hits_per_index(catalog: DataFrame, log: DataFrame, account: str = "sa") -> DataFrame:
    """Matching documents per listed index, 0 where none match."""
    counts = documents_per_index(log, account_is(account)).withColumnRenamed("documents", "hits")
    return (
        catalog.select("index_name")
        .join(counts, "index_name", "left")
        .select("index_name", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"))
    )


def list_indices(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Every index of the cluster listing with its stored document count."""
    return (
        catalog.select("index_name", "status")
        .join(documents_per_index(log), "index_name", "left")
        .select("index_name", "status", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"))
    )


def ordered_indices(log: DataFrame) -> DataFrame:
    """Processing order: ascending binary order of index names.  The index
    list is bounded by the cluster's index count, so one ordered window over
    it is cheap."""
    names = log.select("index_name").distinct()
    return names.select(
        F.row_number().over(Window.orderBy("index_name")).cast("int").alias("position"), "index_name"
    )


def index_summary(log: DataFrame, account: str = "sa") -> DataFrame:
    docs = documents(log, ["ts", "ingested_at", "host", "user_name"])
    late = F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 24 HOURS")
    return docs.groupBy("index_name").agg(
        F.count("*").alias("documents"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("user_name").alias("accounts"),
        F.count_if(F.coalesce(account_is(account), F.lit(False))).alias("sa_events"),
        F.count_if(late).alias("late_events"),
    )


def late_documents(log: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Documents that arrived more than ``lag_hours`` after their event time."""
    late = log.where(F.col("ingested_at") > F.col("ts") + F.expr(f"INTERVAL {int(lag_hours)} HOURS"))
    docs = documents(late, ["ts", "ingested_at", "user_name"])
    return docs.select(
        "index_name",
        "seq",
        "ts",
        "ingested_at",
        F.expr("timestampdiff(SECOND, ts, ingested_at)").cast("bigint").alias("lag_seconds"),
        "user_name",
    )


def duplicate_documents(raw: DataFrame) -> DataFrame:
    """(index_name, seq) pairs delivered more than once, and whether all copies
    are equal in every column.  Rows are compared by the digest of their JSON
    form, so no message is shuffled."""
    # JSON would cut timestamps to milliseconds; as text they stay whole.
    columns = [F.col(n).cast("string").alias(n) if kind.startswith("timestamp") else F.col(n) for n, kind in raw.dtypes]
    whole = F.sha2(F.to_json(F.struct(*columns)), 256)
    return (
        raw.groupBy("index_name", "seq")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            (F.count_distinct(whole) == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
        .select("index_name", "seq", "doc_id", "copies", "identical")
    )


def hits_per_index_per_account(log: DataFrame) -> DataFrame:
    return log.groupBy("index_name", "user_name").agg(F.count_distinct("seq").alias("events"))


def account_name_variants(log: DataFrame, account: str = "sa") -> DataFrame:
    """Names a token match on the account accepts but the exact match rejects."""
    rows = log.where(
        (F.col("user_name") != F.lit(account))
        & F.coalesce(F.arrays_overlap(tokens("user_name"), tokens(F.lit(account))), F.lit(False))
    )
    return rows.groupBy("user_name").agg(
        F.count_distinct("index_name", "seq").alias("events"),
        F.count_distinct("host").alias("hosts"),
    )


def new_hosts_per_index(log: DataFrame, account: str = "sa") -> DataFrame:
    rows = log.where(account_is(account) & F.col("host").isNotNull()).select("index_name", "host")
    per_index = rows.groupBy("index_name").agg(F.count_distinct("host").alias("hosts"))
    firsts = rows.groupBy("host").agg(F.min("index_name").alias("index_name"))
    new = firsts.groupBy("index_name").agg(F.count("*").alias("new_hosts"))
    return per_index.join(new, "index_name", "left").select(
        "index_name", "hosts", F.coalesce("new_hosts", F.lit(0)).cast("bigint").alias("new_hosts")
    )


def actions_per_host(actions: DataFrame) -> DataFrame:
    """Per host: documents, distinct short messages and action keys, time span.
    ``actions`` are account rows with short_message and action_key."""
    docs = documents(actions, ["host", "short_message", "action_key", "ts"])
    return docs.groupBy("host").agg(
        F.count("*").alias("events"),
        F.count_distinct("short_message").alias("actions"),
        F.count_distinct("action_key").alias("action_keys"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def activity_times(actions: DataFrame) -> DataFrame:
    """First and last event time, documents and indices per (host, action)."""
    docs = documents(actions, ["host", "short_message", "ts"])
    return docs.groupBy("host", "short_message").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count("*").alias("events"),
        F.count_distinct("index_name").alias("indices"),
    )


def action_message_variants(actions: DataFrame) -> DataFrame:
    docs = documents(actions, ["short_message", "message", "host_name"])
    return docs.groupBy("short_message").agg(
        F.count("*").alias("events"),
        F.count_distinct("message").alias("messages"),
        F.count_distinct("host_name").alias("hosts"),
    )


def top_actions(actions: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent action keys.  The sort is a distributed top-k
    (each partition keeps k rows), never a global sort of all keys."""
    counts = documents(actions, ["action_key", "host"]).groupBy("action_key").agg(
        F.count("*").alias("events"), F.count_distinct("host").alias("hosts")
    )
    top = counts.orderBy(F.desc("events"), F.asc("action_key")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("events"), F.asc("action_key"))).cast("int").alias("rank"),
        "action_key",
        "events",
        "hosts",
    )


def hosts_per_account(log: DataFrame) -> DataFrame:
    """First event and document count of every (account, host) pair, in one
    pass over the log."""
    rows = log.where(F.col("user_name").isNotNull() & F.col("host").isNotNull())
    pairs = rows.groupBy("user_name", "host").agg(
        F.min(F.struct("index_name", "seq")).alias("first"), F.count_distinct("index_name", "seq").alias("events")
    )
    return pairs.select("user_name", "host", "first.index_name", "first.seq", "events")


def approx_distinct_hosts_per_index(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct host names per index."""
    return log.groupBy("index_name").agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts_estimate")
    )


def approx_distinct_actions_per_host(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    return actions.groupBy("host").agg(
        F.approx_count_distinct("short_message", rsd).cast("double").alias("actions_estimate")
    )


IPV4 = r"^[0-9]{1,3}([.][0-9]{1,3}){3}$"


def host_name_variants(log: DataFrame, account: str = "sa") -> DataFrame:
    """Host names of the account's activity that name one machine in several
    spellings: equal after lower-casing and dropping the domain suffix
    (``SQL-PROD-01`` and ``sql-prod-01.corp.example``).  One row per
    spelling of every machine that has more than one."""
    rows = log.where(account_is(account) & F.col("host").isNotNull())
    per_host = rows.groupBy("host").agg(
        F.count_distinct("index_name", "seq").alias("events"), F.min("index_name").alias("first_index")
    )
    # An IPv4 address is a machine of its own, not a name with a domain.
    machine = F.when(F.col("host").rlike(IPV4), F.col("host")).otherwise(F.lower(F.substring_index("host", ".", 1)))
    keyed = per_host.withColumn("machine", machine)
    spellings = keyed.groupBy("machine").agg(F.count("*").alias("variants")).where(F.col("variants") > 1)
    return keyed.join(spellings, "machine").select("machine", "host", "events", "first_index", "variants")


def _stretch(minutes: int) -> Column:
    """The number of the stretch of ``minutes`` on the clock that holds ``ts``."""
    since = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    return F.floor(since / (minutes * 60_000_000))


def _active_stretches(timed: DataFrame, gap_minutes: int) -> DataFrame:
    """Each host's stretches with events: ``first`` and ``last`` event, their
    number ``n``, and whether a period ``opens`` there, because the event before
    is more than the gap away."""
    stretches = timed.groupBy("host", "stretch").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"))
    before = F.lag("last").over(Window.partitionBy("host").orderBy("stretch"))
    return stretches.withColumn("opens", F.coalesce(F.col("first") > before + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES"), F.lit(True)))


def activity_sessions(actions: DataFrame, gap_minutes: int) -> DataFrame:
    """Periods in which each event of a host follows the one before within
    ``gap_minutes``.

    A host may hold a third of all events, so no task sees all its rows:
    events are first summed up per host and stretch of ``gap_minutes`` on the
    clock.  Two events of one stretch are never further apart than the gap, so
    only the ends of neighbouring stretches have to be compared, and a host
    has at most as many stretches as its time span allows.
    """
    timed = actions.where(F.col("ts").isNotNull()).withColumn("stretch", _stretch(gap_minutes))
    so_far = Window.partitionBy("host").orderBy("stretch")
    numbered = _active_stretches(timed, gap_minutes).withColumn("period", F.sum(F.col("opens").cast("int")).over(so_far))
    periods = numbered.groupBy("host", "period").agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("events"))
    kinds = (
        timed.select("host", "stretch", "short_message").distinct()
        .join(numbered.select("host", "stretch", "period"), ["host", "stretch"])
        .groupBy("host", "period").agg(F.count_distinct("short_message").alias("actions"))
    )
    return periods.join(kinds, ["host", "period"]).select("host", "started", "ended", "events", "actions")


def preceding_accounts(log: DataFrame, account: str = "sa", gap_minutes: int = 30, lookback_minutes: int = 60) -> DataFrame:
    """Other accounts active on a host within ``lookback_minutes`` before each
    period of the account's activity there: who may stand behind a shared
    account.  Periods end after ``gap_minutes`` without an event.

    Events meet periods by host and stretch of the clock: what precedes a
    period lies in the stretch of its start or the one before.  So a busy host
    is spread over its hours, and each event meets only the few periods that
    start in two stretches.
    """
    named = log.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    own = named.where(account_is(account)).select("host", "ts", _stretch(gap_minutes).alias("stretch"))
    started = _active_stretches(own, gap_minutes).where("opens").select("host", F.col("first").alias("ts"))
    here = _stretch(lookback_minutes)
    periods = started.select("host", F.col("ts").alias("started"), F.explode(F.array(here - 1, here)).alias("stretch"))
    others = named.where(~F.col("user_name").isin(account, "-")).select("index_name", "seq", "host", "user_name", "ts", here.alias("stretch"))
    recent = F.col("ts").between(F.col("started") - F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES"), F.col("started"))
    found = documents(others.join(periods, ["host", "stretch"]).where(recent), ["host", "started", "user_name", "ts"])
    return found.groupBy("host", "started", "user_name").agg(F.max("ts").alias("last_seen"), F.count("*").alias("events"))


def domain_user_actions(raw: DataFrame, domain: str | None = None) -> DataFrame:
    """What every user of a domain did: first and last time, documents and
    hosts per short message.  Rows without a domain or an account are left out."""
    who = F.col("winlog.event_data")
    rows = raw.where(who["SubjectDomainName"].isNotNull() & who["SubjectUserName"].isNotNull())
    if domain is not None:
        rows = rows.where(who["SubjectDomainName"] == domain)
    named = rows.select(
        "index_name", "seq", "ts", F.col("host.name").alias("host"), who["SubjectDomainName"].alias("domain"), who["SubjectUserName"].alias("user_name"),
        first_sentence(F.coalesce("message", F.lit(""))).alias("short_message"),
    )
    return named.distinct().groupBy("domain", "user_name", "short_message").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count("*").alias("events"), F.count_distinct("host").alias("hosts")
    )


def export_plan(catalog: DataFrame, parsed: DataFrame) -> DataFrame:
    """Which indices have to be exported, or exported again.

    A session is complete when all its pages are valid, one of them has no hits
    (the search was read to its end) and it holds as many documents as the
    search declared.  ``missing`` counts the documents that are not there.
    """
    session = ["index_name", "scroll_id"]
    ended = F.col("parsed") & (F.coalesce(F.size("hits"), F.lit(0)) <= 0)
    pages = parsed.groupBy(*session).agg(F.every("parsed").alias("valid"), F.some(ended).alias("ended"), F.max("declared").alias("declared"))
    read = parsed.select(*session, F.explode(hit_ids()).alias("doc_id")).groupBy(*session).agg(F.count_distinct("doc_id").alias("read"))
    sessions = pages.join(read, session, "left").withColumn("read", F.coalesce("read", F.lit(0)))
    complete = F.coalesce(F.col("valid") & F.col("ended") & (F.col("read") >= F.col("declared")), F.lit(False))
    per_index = sessions.groupBy("index_name").agg(
        F.count("*").alias("sessions"), F.count_if(~complete).alias("incomplete"),
        F.sum(F.greatest(F.coalesce(F.col("declared") - F.col("read"), F.lit(0)), F.lit(0))).alias("missing"),
    )
    open_indices = catalog.where(F.col("status") == "open").select("index_name").distinct()
    action = F.when(F.col("sessions") == 0, "export").when(F.col("incomplete") > 0, "repeat").otherwise("use")
    return open_indices.join(per_index, "index_name", "full").fillna(0).withColumn("action", action)
