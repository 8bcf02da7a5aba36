"""Queries that return a case-folded action key, against a brute-force
computation with Python's str.lower()/str.strip() over the same rows."""

import os

import duckdb

from auditflow.plans import queries
from tests.conftest import data_dir

FOLDER = os.path.join(data_dir(), "sf0.001")


def sa_docs():
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT DISTINCT index_name, seq, host.name, winlog.event_data.SubjectUserName, message
            FROM read_parquet('{FOLDER}/audit_events.parquet')"""
    ).fetchall()
    return rows


def short(m):
    return m.split(".", 1)[0].strip() if "." in m else m


def test_message_keys(spark):
    got = {(r.index_name, r.seq): (r.short_message, r.action_key) for r in queries.message_keys(spark, FOLDER).collect()}
    for index, seq, _h, _u, m in sa_docs():
        s = None if m is None else short(m)
        assert got[(index, seq)] == (s, None if s is None else s.lower().strip())


def test_first_per_normalized_action(spark):
    best = {}
    for index, seq, host, user, m in sa_docs():
        if user != "sa":
            continue
        s = short(m or "")
        k = s.lower().strip()
        if k not in best or (index.encode(), seq) < (best[k][0].encode(), best[k][1]):
            best[k] = (index, seq, s)
    got = {r.action_key: (r.index_name, r.seq, r.short_message) for r in queries.first_per_normalized_action(spark, FOLDER).collect()}
    assert got == best


def test_top_actions(spark):
    counts, hosts = {}, {}
    for _index, _seq, host, user, m in sa_docs():
        if user == "sa":
            k = short(m or "").lower().strip()
            counts[k] = counts.get(k, 0) + 1
            hosts.setdefault(k, set()).add(host if host is not None else "Неизвестно")
    ranked = sorted(counts, key=lambda k: (-counts[k], k.encode()))[:20]
    got = [(r.rank, r.action_key, r.events, r.hosts) for r in queries.top_actions(spark, FOLDER).orderBy("rank").collect()]
    assert got == [(i + 1, k, counts[k], len(hosts[k])) for i, k in enumerate(ranked)]


def test_action_catalog_keys(spark):
    keys = {short(m).lower().strip() for _i, _s, h, u, m in sa_docs() if u == "sa" and h is not None and m is not None}
    got = queries.action_catalog(spark, FOLDER)
    assert {r.action_key for r in got.collect()} == keys
    assert got.count() == len(keys)
