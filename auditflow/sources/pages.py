"""Exported search responses, one JSON page per row.

A page is parsed in two steps: first its list of hits, each as JSON text, then
hit by hit.  So no value grows with the page, and a page may hold any number of
hits.  A body that is not valid JSON is marked instead of failing the job, and
valid JSON of an unexpected shape keeps its page: what is missing or of another
kind reads as null.  Of repeated keys the last counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.sources.schemas import PAGE_TABLE_SCHEMA

PAGE_KEY = ["scroll_id", "page_no"]


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_TABLE_SCHEMA).parquet(path)


# Exactly what the JSON standard allows: Spark by default accepts more quotes and
# numbers, and rejects long numbers and texts.  (Values nested more than 1000
# deep still count as broken.)
JSON_OPTIONS = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1),
}
LIST_OF_HITS = "hits struct<total: string, hits: array<string>>"
HIT = (
    "_index string, _id string, _source struct<host: string, message: string, "
    "winlog: struct<event_data: struct<SubjectUserName: string>>>"
)
END = '{"end":1}'


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once, whatever is built on them: filters
    cannot move below a generator."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct page with what its body holds.

    ``parsed``: the body is valid JSON, of any kind; ``hits``: the elements of
    ``hits.hits`` with their ``_index``, ``_id`` and ``_source`` fields, null if
    there is no such list; ``declared``: the total the search declared;
    ``host_fault``: some hit carries a host that is present, not null and not an
    object.  (A host that is the text of a JSON object is read as that object.)
    """
    # The parser stops after the first value.  Between a bracket and the end
    # mark, anything before or after the body's own value breaks the syntax or
    # adds an element.
    marked = F.concat(F.lit("["), F.col("body"), F.lit(f",{END}]"))
    usual = _once(pages.dropDuplicates(PAGE_KEY), page=F.from_json(marked, f"array<struct<{LIST_OF_HITS}, end: int>>", JSON_OPTIONS))
    is_usual = F.coalesce((F.size("page") == 2) & (F.get("page", F.lit(1))["end"] == 1), F.lit(False))
    # Only pages that are broken or no objects are parsed again.
    values = F.from_json(marked, "array<string>", JSON_OPTIONS)
    is_json = F.when(is_usual, True).otherwise(F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == END), F.lit(False)))
    found = F.when(is_usual, F.get("page", F.lit(0))["hits"])
    declared = F.get_json_object(found["total"], "$.value").try_cast("bigint")
    listed = _once(usual, parsed=is_json, declared=declared, listed=found["hits"]).drop("page")
    hits = F.transform("listed", lambda hit: F.from_json(hit, HIT, JSON_OPTIONS))
    parsed = _once(listed, hits=hits).drop("listed")

    def not_an_object(hit: Column) -> Column:
        host = hit["_source"]["host"]
        return host.isNotNull() & F.from_json(host, "map<string, string>", JSON_OPTIONS).isNull()

    return parsed.withColumn("host_fault", F.coalesce(F.exists("hits", not_an_object), F.lit(False)))


def hit_ids() -> Column:
    """The document ids of a parsed page's hits."""
    return F.transform("hits", lambda hit: hit["_id"])


def page_faults(parsed: DataFrame) -> DataFrame:
    """Reason a page cannot be used, or null for a good page."""
    return parsed.withColumn(
        "reason",
        F.when(~F.col("parsed"), F.lit("unparsable")).when(F.col("host_fault"), F.lit("host_not_object")),
    )


def unnest_hits(parsed: DataFrame) -> DataFrame:
    """One row per hit of every readable page, with its position in the page.

    ``host`` is the host object's name; a non-object host gives null.
    """
    return (
        parsed.where("parsed")
        .select(
            "scroll_id",
            "page_no",
            F.col("index_name").alias("page_index"),
            F.posexplode("hits").alias("position", "hit"),
        )
        .select(
            "scroll_id",
            "page_no",
            "page_index",
            "position",
            F.col("hit._index").alias("index_name"),
            F.col("hit._id").alias("doc_id"),
            F.from_json("hit._source.host", "name string", JSON_OPTIONS)["name"].alias("host"),
            F.col("hit._source.winlog.event_data.SubjectUserName").alias("user_name"),
            F.col("hit._source.message").alias("message"),
        )
    )
