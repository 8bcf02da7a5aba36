"""Exported search pages: unnesting, coverage and quarantine."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from auditflow.plans import queries
from tests.golden import golden_events, store_tables

T = dt.datetime(2026, 11, 2)

# Search responses below are made up for the tests.


def page(sid, no, hits, total=4, index="i1"):
    body = {"_scroll_id": sid, "took": 3, "hits": {"total": {"value": total}, "hits": hits}}
    return (sid, no, index, T, json.dumps(body, ensure_ascii=no % 2 == 0))


def hit(i, host={"name": "h1"}, user="sa", message="Logon ok. x", index="i1"):
    src = {"message": message, "winlog": {"event_data": {"SubjectUserName": user}}}
    if host != "absent":
        src["host"] = host
    return {"_index": index, "_id": f"id{i}", "_score": 1.0, "_source": src}


def folder_with(spark, scratch, pages):
    return store_tables(spark, scratch, golden_events(spark), pages=pages)


def test_coverage_of_pages_with_two_one_and_no_hits(spark, scratch):
    pages = [page("s1", 0, [hit(1), hit(2)]), page("s1", 1, [hit(3)]), page("s1", 2, [])]
    pages += [page("s0", 0, [], total=0, index="i0")]
    f = folder_with(spark, scratch, pages)
    rows = {r.scroll_id: r for r in queries.index_coverage(spark, f).collect()}
    assert (rows["s1"].pages, rows["s1"].declared, rows["s1"].hits_read, rows["s1"].percent) == (3, 4, 3, 75.0)
    assert rows["s0"].percent is None and rows["s0"].hits_read == 0
    assert queries.unnest_hits(spark, f).count() == 3


def test_escaped_and_raw_non_ascii_decode_alike(spark, scratch):
    pages = [page("s1", 0, [hit(1, message="Вход. a")]), page("s1", 1, [hit(2, message="Вход. b")])]
    f = folder_with(spark, scratch, pages)
    assert {r.message for r in queries.unnest_hits(spark, f).collect()} == {"Вход. a", "Вход. b"}
    assert os.path.isdir(f)


# Made-up bodies: is each valid JSON?
BODIES = {
    '{"hits": {"hits": []}} tail': False, '{"a": 1}{"b"': False, "{'a': 1}": False, '{"a": NaN}': False, '{"a": 1': False,
    "": False, "1,2": False, "[1]]": False, '{"a": 1}}': False, '1,"b":2': False,
    "null": True, "[]": True, '{"took": "3"}': True, '{"hits": {"total": 5}}': True, ' {"a": 1}\n': True,
    '{"hits": {"hits": [{"_source": {"winlog": "text"}}]}}': True,
}


def test_bad_bodies_are_those_that_are_not_json(spark):
    from auditflow.sources.pages import parse_pages

    rows = [(str(i), 0, "i", None, body) for i, body in enumerate(BODIES)]
    pages = spark.createDataFrame(rows, "scroll_id string, page_no int, index_name string, fetched_at timestamp_ntz, body string")
    parsed = parse_pages(pages)
    assert {r.body: r.parsed for r in parsed.collect()} == BODIES
    plan = parsed.where("parsed and not host_fault").selectExpr("explode(hits)")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("from_json(ArrayType(StructType") == 1


def test_every_valid_page_gives_its_hits(spark, scratch):
    # Made-up pages: repeated keys, a very long number, deep nesting, a total
    # that is no object.
    repeated = '{"took":1,"took":2,"hits":{"hits":[],"total":{"value":1},"hits":[{"_id":"old","_id":"a","_source":{"host":{"name":"x","name":"h"}}}]}}'
    number = '{"hits":{"hits":[{"_id":"b","n":%s,"_source":{"host":{"name":"h","load":-1.%s}}}]}}' % ("9" * 1200, "3" * 1200)
    nested = '{"hits":{"total":7,"hits":[{"_id":"c","x":%s1%s,"_source":{"host":{"name":"h"}}}]}}' % ("[" * 900, "]" * 900)
    odd_host = '{"hits":{"hits":[{"_id":"d","_source":{"host":"{h"}}]}}'
    bodies = [repeated, number, nested, odd_host, repeated[:-1], number[:-2]]
    pages = [("s", i, f"i{i}", T, body) for i, body in enumerate(bodies)]
    f = folder_with(spark, scratch, pages)
    assert {(r.doc_id, r.host) for r in queries.unnest_hits(spark, f).collect()} == {("a", "h"), ("b", "h"), ("c", "h"), ("d", None)}
    assert {(r.page_no, r.reason) for r in queries.bad_pages(spark, f).collect()} == {(3, "host_not_object"), (4, "unparsable"), (5, "unparsable")}


def test_pages_beyond_128_mb(spark, scratch):
    from auditflow.sources.pages import page_faults, parse_pages, unnest_hits

    start, end = json.dumps(hit(1, message="@")).split("@")
    one = F.concat(F.lit(start), F.repeat(F.lit("long text "), 1410), F.lit(end))
    body = F.concat(F.lit('{"hits":{"total":{"value":10000},"hits":['), F.array_join(F.array_repeat(one, 10_000), ","), F.lit("]}}"))
    whole = spark.range(1).selectExpr("'s' scroll_id", "0 page_no", "'i' index_name").withColumn("body", body)
    whole.write.parquet(f"{scratch}/large")
    whole = spark.read.parquet(f"{scratch}/large")
    cut = whole.withColumn("body", F.expr("substring(body, 1, length(body) - 1)"))
    assert whole.select(F.octet_length("body")).first()[0] > 141_000_000
    parsed = parse_pages(whole)
    assert unnest_hits(parsed).where("host = 'h1' and length(message) = 14100").count() == 10_000
    assert [r.reason for r in page_faults(parse_pages(cut)).select("reason").collect()] == ["unparsable"]
