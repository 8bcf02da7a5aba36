"""Repeated lines against a plain pass over the documents in order."""

import random

from auditflow.llm.line_dedup import FAN, LineRuns, drop_repeated_lines
from pyspark.sql import functions as F
from tests.llm.corpus import documents, odd_documents

BLANKS = " \t\n\x0b\x0c\r"


def plain_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def kept_lines(rows):
    first = {}
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        for line in (text or "").split("\n"):
            first.setdefault(plain_key(line), key)
    found = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = [l for l in lines if len(plain_key(l)) < 10 or first[plain_key(l)] == key]
        found.append((key, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


def test_lines_stay_in_their_first_document(spark):
    rng = random.Random(1)
    lines = ["Read our TERMS of use", " read our terms of use\t", "ÄRGER an der Straße", "ärger an der straße", "short", "", "a b c d e f", " read our terms of use"]
    lines += [f"made-up line number {i}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in rng.sample(range(1000), 200)]
    rows += [(2000, None), (2001, ""), (2002, "\n\n"), (None, "made-up line number 1\nheld by no other document"), (3000, rows[0][1]), (3000, rows[1][1])]
    docs = documents(spark, rows).repartition(7)
    assert in_order(drop_repeated_lines(docs).collect()) == in_order(kept_lines(rows))


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert in_order(drop_repeated_lines(docs).collect()) == in_order(kept_lines([tuple(r) for r in docs.select("doc_id", "text").collect()]))
    assert drop_repeated_lines(docs.where("false")).collect() == []


def test_runs_are_merged_and_only_new_lines_move(spark):
    runs = LineRuns(spark)
    for batch in range(FAN + 2):
        ids = spark.range(batch * 10, batch * 10 + 15)
        runs.add(ids.select(F.lit(batch).alias("id"), F.xxhash64("id").alias("hash"), F.col("id").alias("check")))
    assert [len(level) for level in runs.levels] == [2, 1]
    found = {r["check"]: r["first"] for r in runs.first_holders().collect()}
    assert found == {i: max(0, (i - 5) // 10) for i in range((FAN + 1) * 10 + 15)}
    new = spark.range(5).select(F.xxhash64("id").alias("hash"), F.col("id").alias("check")).groupBy("hash", "check").count()
    joined = new.join(spark.table(runs.levels[1][0]).hint("merge"), ["hash", "check"], "left_anti")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    runs.close()


def test_no_python_worker_takes_part(spark):
    plan = drop_repeated_lines(odd_documents(spark))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
