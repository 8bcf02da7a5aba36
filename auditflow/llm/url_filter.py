"""URL filter: allow and block rules, and character models for the rest.

A rule names a host and a path prefix and holds for the host's subdomains
too; the longest fitting rule decides.  URLs without a rule are judged by two
smoothed variable-order Markov models of characters, one learned from all
allowed and one from all blocked URLs: the difference of their log-likelihood
per character is compared with a threshold calibrated on the same URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from auditflow.llm.shared import saved

MAX_ORDER = 4
ALPHABET = 128
DIGITS = str.maketrans("123456789", "000000000")
CLASSES = ("allow", "block")
# Addresses are scored in blocks of at most 2**BLOCK_BITS.
BLOCK_BITS = 12
# Scores are binned at this width, up to this distance from 0, to calibrate.
BIN, FURTHEST = 0.01, 10.0

Rule = tuple[str, str, str]  # verdict, host, path prefix


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty if the URL is null or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, or null."""
    def fits(h: str, p: str) -> Column:
        return ((host == h) | host.endswith("." + h)) & path.startswith(p)

    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(
        *[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in longest_first],
        F.lit(None),
    )


def character_grams(address: str) -> list[str]:
    """For each character of an address, and for its end, the character after
    the ``MAX_ORDER`` characters before it.  All digits count as 0."""
    padded = "\x01" * MAX_ORDER + address.translate(DIGITS) + "\x02"
    return [padded[i : i + MAX_ORDER + 1] for i in range(len(address) + 1)]


def block_grams(addresses: DataFrame) -> DataFrame:
    """``block``, ``gram`` and how often the gram occurs in the block's
    allowed and blocked addresses, for every gram of ``addresses(block,
    address, verdict)``."""

    @F.arrow_udf("array<string>")
    def grams(column: pa.Array) -> pa.Array:
        return pa.array(map(character_grams, column.to_pylist()), pa.list_(pa.string()))

    each = addresses.select("block", "verdict", F.explode(grams("address")).alias("gram"))
    return each.groupBy("block", "gram").agg(*[F.count_if(F.col("verdict").eqNullSafe(v)).alias(v + "_n") for v in CLASSES])


def gram_differences(grams: DataFrame) -> DataFrame:
    """``gram`` and ``difference``, the log-likelihood of its last character
    after the others, allowed minus blocked, for every gram counted in
    ``grams``.  The counts are tables that grow with the addresses."""
    sums = [F.sum(f"{v}_n").alias(f"{v}_n") for v in CLASSES]
    whole = grams.groupBy("gram").agg(*sums)
    ends = F.explode(F.array(*[F.substring("gram", -n, n) for n in range(1, MAX_ORDER + 2)]))
    counts = saved(whole.select(ends.alias("gram"), *[f"{v}_n" for v in CLASSES]).groupBy("gram").agg(*sums), "grams")
    context = F.expr("left(gram, length(gram) - 1)").alias("context")
    contexts = counts.groupBy(context).agg(*[F.sum(f"{v}_n").alias(f"{v}_context") for v in CLASSES])
    known = saved(counts.withColumn("context", context).join(contexts, "context").drop("context"), "contexts")
    # Each order leans on the shorter one as if it had been seen twice; an
    # unseen context leaves the shorter one's estimate.
    found = None
    for order in range(MAX_ORDER + 1):
        longer = known.where(F.length("gram") == order + 1)
        if found is None:
            longer = longer.select("*", *[F.lit(1 / ALPHABET).alias(f"{v}_shorter") for v in CLASSES])
        else:
            shorter = found.select(F.col("gram").alias("end"), *[F.col(v).alias(f"{v}_shorter") for v in CLASSES])
            longer = longer.join(shorter, F.substring("gram", -order, order) == F.col("end"))
        found = longer.select(
            "gram", *[((F.col(f"{v}_n") + 2 * F.col(f"{v}_shorter")) / (F.col(f"{v}_context") + 2)).alias(v) for v in CLASSES]
        )
    return found.select("gram", (F.log(CLASSES[0]) - F.log(CLASSES[1])).alias("difference"))


def with_scores(addresses: DataFrame) -> DataFrame:
    """Add ``score``, the length-normalised log-likelihood difference of
    ``address``, learned from the rows with a ``verdict``.  Rows meet the
    grams they need block by block, so a frequent gram is sent once a block."""
    grams = saved(block_grams(addresses), "block-grams")
    needed = grams.select("block", "gram").join(gram_differences(grams), "gram")

    def score(rows: pa.Table, values: pa.Table) -> pa.Table:
        difference = dict(zip(values.column("gram").to_pylist(), values.column("difference").to_pylist()))
        scores = [sum(map(difference.__getitem__, character_grams(a))) / (len(a) + 1) for a in rows.column("address").to_pylist()]
        return rows.append_column("score", pa.array(np.clip(scores, -FURTHEST, FURTHEST), pa.float64()))

    schema = StructType([*addresses.schema, StructField("score", DoubleType())])
    return addresses.groupBy("block").cogroup(needed.groupBy("block")).applyInArrow(score, schema)


def calibrated_threshold(bins: dict[tuple[str, int], int]) -> float:
    """The score from which URLs are allowed, so that the shares of allowed
    and blocked URLs on the wrong side are smallest in sum; among equally
    good thresholds the middle one."""
    edges = np.arange(-round(FURTHEST / BIN), round(FURTHEST / BIN) + 1)
    counts = np.array([[bins.get((verdict, int(e)), 0) for e in edges] for verdict in CLASSES], float)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    below = np.concatenate([np.zeros((2, 1)), np.cumsum(counts, axis=1)[:, :-1]], axis=1)
    wrong = below[0] + 1 - below[1]
    best = edges[np.isclose(wrong, wrong.min())]
    return float(best[len(best) // 2] - 0.5) * BIN


def filter_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``) and ``score``, the models'
    difference for pages without a rule.  Pages without host and path, and all
    pages without a rule if the rules give no examples of both verdicts, are
    allowed with a null score."""
    parts = pages.select(F.col(key).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    parts = saved(
        parts.select("*", F.concat("host", "path").alias("address"), found.alias("found"), block.alias("block"))
        .select("*", "found.rule", "found.verdict")
        .drop("found"),
        "addresses",
    )
    threshold = 0.0
    if parts.where("verdict is not null").select("verdict").distinct().count() < len(CLASSES):
        judged = parts.withColumn("score", F.lit(None).cast("double"))
    else:
        scored = saved(with_scores(parts), "scores")
        bins = scored.where("verdict is not null").groupBy("verdict", F.round(F.col("score") / BIN).cast("int")).count().collect()
        threshold = calibrated_threshold({(r[0], r[1]): r[2] for r in bins})
        judged = scored.withColumn("score", F.when(F.col("rule").isNull() & (F.col("address") != ""), F.col("score")))
    by_model = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(key), "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score"
    )
