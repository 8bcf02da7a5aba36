"""Text expressions against Python's own string methods."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditflow.functions.text import WHITESPACE, action_key, first_sentence, strip_ws, tokens

SPECIAL = list(WHITESPACE) + ["​", ".", "İ", "Σ", "ς", "Ω", "Вход", "a", "B", " ", "sa", "-", "_"]


def py_first_sentence(m):
    if m is None:
        return None
    return m.split(".", 1)[0].strip() if "." in m else m


def py_key(m):
    s = py_first_sentence(m)
    return None if s is None else s.lower().strip()


texts = st.lists(st.sampled_from(SPECIAL) | st.text(max_size=3), max_size=8).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_first_sentence_and_key_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "m string")
    got = df.select("m", first_sentence("m").alias("s"), action_key(first_sentence("m")).alias("k")).collect()
    for r in got:
        assert r.s == py_first_sentence(r.m)
        assert r.k == py_key(r.m)


def test_whitespace_set_is_pythons():
    assert WHITESPACE == "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def test_strip_keeps_zero_width_space(spark):
    v = " ​x　"
    assert spark.range(1).select(strip_ws(F.lit(v))).first()[0] == v.strip() == "​x"


@pytest.mark.parametrize(
    "name,matches",
    [("sa", True), ("SA", True), ("Sa", True), (" sa", True), ("sa-backup", True), ("usa", False), ("sa_x", False), ("", False)],
)
def test_tokens_of_account_names(spark, name, matches):
    row = spark.range(1).select(F.arrays_overlap(tokens(F.lit(name)), tokens(F.lit("sa"))).alias("m")).first()
    assert bool(row.m) is matches
