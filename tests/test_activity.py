"""Timelines and sessions of an account against plain Python."""

import datetime as dt
import random

from auditflow.operators.stats import activity_sessions, preceding_accounts


def test_sessions_end_after_the_gap(spark):
    rng = random.Random(1)
    start = dt.datetime(2026, 1, 1)
    rows = [(h, "act%d" % rng.randint(0, 3), start + dt.timedelta(seconds=rng.randint(0, 400_000))) for h in "ab" for _ in range(150)]
    rows += [("c", "x", start), ("c", "y", start + dt.timedelta(minutes=30)), ("c", "y", start + dt.timedelta(minutes=60, seconds=1))]
    expected = []
    for host in "abc":
        period = []
        for _, action, ts in sorted((r for r in rows if r[0] == host), key=lambda r: r[2]):
            if period and ts - period[-1][1] > dt.timedelta(minutes=30):
                expected.append((host, period[0][1], period[-1][1], len(period), len({a for a, _ in period})))
                period = []
            period.append((action, ts))
        expected.append((host, period[0][1], period[-1][1], len(period), len({a for a, _ in period})))
    found = activity_sessions(spark.createDataFrame(rows, "host string, short_message string, ts timestamp_ntz"), 30)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_accounts_before_a_period(spark):
    start = dt.datetime(2026, 1, 1, 12)
    # Made-up events: minute, host, account.
    events = [
        (0, "a", "sa"), (30, "a", "sa"), (61, "a", "sa"),  # periods start at 0 and 61
        (-60, "a", "eve"), (0, "a", "eve"), (-61, "a", "ann"), (1, "a", "ann"), (5, "b", "bob"),
        (-5, "a", "-"), (-5, "a", None), (-5, "a", "SA"), (-5, None, "eve"), (-5, None, "sa"),
    ]
    rows = [("i", n, host, user, start + dt.timedelta(minutes=m)) for n, (m, host, user) in enumerate(events)]
    rows += [*rows[3:5], ("i", 99, "a", "eve", None), ("i", 100, "a", "sa", None)]  # delivered again, and without a time
    found = preceding_accounts(spark.createDataFrame(rows, "index_name string, seq long, host string, user_name string, ts timestamp_ntz"))
    minutes = lambda ts: (ts - start).total_seconds() / 60
    assert sorted((minutes(r.started), r.user_name, minutes(r.last_seen), r.events) for r in found.collect()) == [
        (0, "SA", -5, 1), (0, "eve", 0, 2), (61, "ann", 1, 1),
    ]
