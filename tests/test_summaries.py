"""Stored summaries against exact counts over the same windows."""

import os
from collections import Counter

import pytest
from auditflow.plans import runs
from auditflow.plans.tables import Tables
from tests.conftest import data_dir

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(data_dir(), f))]


def short(message):
    return message.split(".", 1)[0].strip() if "." in message else message


@pytest.mark.parametrize("folder", FOLDERS)
def test_trailing_estimates_keep_their_bounds(spark, folder):
    path = os.path.join(data_dir(), folder)
    events = Tables(spark, path).log().select("index_name", "host", "user_name", "message").collect()
    names = sorted({r.index_name for r in events})
    estimates = {r.index_name: r for r in runs.trailing_distinct_estimates(spark, path).collect()}
    assert sorted(estimates) == names
    frequent = {}
    for r in runs.trailing_frequent_actions(spark, path).collect():
        frequent.setdefault(r.index_name, {})[r.host, r.short_message] = r.events_estimate
    for i, name in enumerate(names):
        window = [r for r in events if r.index_name in names[max(0, i - 6) : i + 1]]
        own = [r for r in window if r.user_name == "sa"]
        exact = [{r.host for r in window}, {r.user_name for r in window}, {r.host for r in own}]
        for values, estimate in zip(exact, estimates[name][1:]):
            n = len(values - {None})
            assert abs(estimate - n) <= 0.05 * n
        counts = Counter(("Неизвестно" if r.host is None else r.host, short(r.message or "")) for r in own)
        found = frequent.get(name, {})
        assert {k for k, n in counts.items() if n >= 0.01 * len(own)} <= set(found)
        assert all(counts[k] >= 0.009 * len(own) and abs(counts[k] - n) <= 0.001 * len(own) for k, n in found.items())
