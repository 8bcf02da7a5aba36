"""Command line: run jobs incrementally, lay out events, or print a query.

    python -m auditflow run unique_actions --events /data/events --state /shared/audit/ua
    python -m auditflow run unique_actions --pages /data/pages --state /shared/audit/ua-pages
    python -m auditflow audit --events /data/events --state /shared/audit
    python -m auditflow store --events /data/new.parquet --out /data/events
    python -m auditflow query index_summary --tables /data/audit [--limit 50]

``run`` processes the indices missing from the job folder's ledger, commits
the report and then the ledger, and prints the indices it recorded.  The host
inventory has no ledger: each run covers all indices and replaces the last one,
text report included.  With ``--known``, actions of an earlier CSV report are not
reported again.  ``audit``
does so for every job and writes the text host report as well.  ``store``
writes events in ``index_name=`` folders, of which a run opens only those it
needs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.plans import queries, runs
from auditflow.plans.audit import INVENTORY, LEDGER_JOBS, run_audit, write_host_inventory
from auditflow.plans.incremental import JobState, run_job
from auditflow.plans.pages_jobs import run_pages_job, write_host_inventory_from_pages
from auditflow.session import build_session
from auditflow.sinks.events import write_events
from auditflow.sinks.reports import read_csv_report_keys
from auditflow.sources.events import read_events
from auditflow.sources.pages import read_pages
from auditflow.sources.state import inline_names, read_index_catalog


def parse(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="auditflow")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="incremental run of one job")
    run.add_argument("job", choices=[*LEDGER_JOBS, INVENTORY])
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--events", help="stored events (Parquet folder or file)")
    source.add_argument("--pages", help="exported search response pages (Parquet)")
    run.add_argument("--known", help="CSV report whose actions are known already")

    audit = sub.add_parser("audit", help="incremental run of all jobs, with the host report")
    audit.add_argument("--events", required=True, help="stored events (Parquet folder or file)")

    for command in (run, audit):
        command.add_argument("--state", required=True, help="folder of reports, quarantine and ledgers")
        command.add_argument("--account", default="sa")
        command.add_argument("--label", default="collector-01")
        command.add_argument("--catalog", help="index listing (Parquet); default: indices present in the events")

    store = sub.add_parser("store", help="lay out events in one folder per index")
    store.add_argument("--events", required=True)
    store.add_argument("--out", required=True)

    query = sub.add_parser("query", help="print a named query over a folder of tables")
    query.add_argument("name")
    query.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
    query.add_argument("--limit", type=int, default=100, help="rows to print")
    return parser.parse_args(argv)


def listing(spark: SparkSession, catalog: str | None, events: DataFrame) -> DataFrame:
    if catalog is None:
        return events.select("index_name")
    return read_index_catalog(spark, catalog).where(F.col("status") == "open").select("index_name")


def print_query(spark: SparkSession, name: str, folder: str, limit: int) -> int:
    query = getattr(queries, name, None) or getattr(runs, name, None)
    if query is None or name.startswith("_"):
        print(f"unknown query {name}", file=sys.stderr)
        return 2
    # Spark itself says so when there are more rows.
    query(spark, folder).show(limit, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    args = parse(argv)
    spark = build_session("auditflow")
    if args.command == "query":
        return print_query(spark, args.name, args.tables, args.limit)
    if args.command == "store":
        write_events(read_events(spark, args.events), args.out)
        return 0
    state = JobState(args.state)
    if args.command == "run":
        known = read_csv_report_keys(spark, args.known) if args.known else None
        if args.pages:
            pages = read_pages(spark, args.pages)
            if args.job == INVENTORY:
                done = write_host_inventory_from_pages(pages, state, args.account)
            else:
                done = run_pages_job(spark, pages, state, args.account, args.job, args.label, known)
        else:
            events = read_events(spark, args.events)
            indices = listing(spark, args.catalog, events)
            if args.job == INVENTORY:
                done = inline_names(indices)
                write_host_inventory(events, state, done, args.account)
            else:
                done = run_job(spark, args.job, events, state, indices, None, args.account, args.label, known)
    else:
        events = read_events(spark, args.events)
        summary = run_audit(spark, events, inline_names(listing(spark, args.catalog, events)), args.state, args.account, args.label)
        for row in summary.orderBy("job", "index_name").collect():
            print(*row, sep="\t")
        return 0
    print("\n".join(done) if done else "nothing to do")
    return 0


if __name__ == "__main__":
    sys.exit(main())
