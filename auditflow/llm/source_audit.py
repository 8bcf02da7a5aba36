"""How the sources of each language differ in their words.

Tasks count terms with Arrow's own functions: texts are lower-cased, split,
dictionary-encoded and grouped by hash.  What leaves a task are columns of
counts, packed by shard, a share of all terms; Spark moves them as a few large
values, not row by row.  A shard adds up its columns, drops rare terms and
becomes a matrix of terms by sources, from which the divergences come as whole
numbers, without rounding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditflow.llm.shared import saved, text_slices

NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Rows of counts that a task gathers before it adds them up.
GATHERED_ROWS = 1 << 22
MATRIX_CELLS = 1 << 22  # terms times sources that are compared at a time
COUNTS = ["lang", "source", "term", "count", "docs"]


def term_counts(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> pa.Table:
    """``COUNTS`` of some texts: how often each language and source has a term
    and in how many texts.  A term is a run of letters and other characters
    beyond ASCII.  Every text adds a row without a term, so that no source is
    lost."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=NO_TERM)
    terms, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.not_equal(terms, "")  # left where a text starts or ends without a term
    terms, owner = terms.filter(full).dictionary_encode(), owner.filter(full)
    per_text = pa.table({"owner": owner, "term": terms.indices}).group_by(["owner", "term"]).aggregate([([], "count_all")])
    owner = per_text["owner"].combine_chunks()
    groups = pa.table({"lang": langs.dictionary_encode(), "source": sources.dictionary_encode()})
    per_text = groups.take(owner).append_column("term", per_text["term"]).append_column("count", per_text["count_all"])
    found = per_text.group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ([], "count_all")])
    found = found.set_column(2, "term", terms.dictionary.take(found["term"].combine_chunks())).rename_columns(COUNTS)
    bare = groups.group_by(["lang", "source"]).aggregate([])
    return pa.concat_tables([found, bare], promote_options="default")


def added_up(tables: list[pa.Table]) -> pa.Table:
    """One table of counts from several."""
    rows = pa.concat_tables(tables).unify_dictionaries().combine_chunks()
    found = rows.group_by(COUNTS[:3]).aggregate([("count", "sum"), ("docs", "sum")])
    return found.rename_columns(COUNTS)


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(value: bytes) -> pa.Table:
    return pa.ipc.open_stream(value).read_all()


def counted_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``counts``, packed ``COUNTS``, of ``docs(lang, source, text)``."""

    def deal(tables: list[pa.Table]) -> pa.RecordBatch:
        rows = added_up(tables)
        shard = np.fromiter(map(zlib.crc32, pc.fill_null(rows["term"], "").cast(pa.binary()).to_pylist()), np.int64, len(rows)) % shards
        order = np.argsort(shard, kind="stable")
        rows, shard = rows.take(order), shard[order]
        own, starts = np.unique(shard, return_index=True)
        parts = [packed(rows.slice(a, b - a)) for a, b in zip(starts, [*starts[1:], len(rows)])]
        return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), pa.array(parts, pa.binary())], ["shard", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in batches:
            for part in text_slices(batch, 2):
                tables.append(term_counts(*part.columns))
                if sum(map(len, tables)) > GATHERED_ROWS:
                    yield deal(tables)
                    tables = []
        if tables:
            yield deal(tables)

    return docs.mapInArrow(count, "shard int, counts binary")


def kept_terms(shards: DataFrame, min_docs: int) -> DataFrame:
    """Add up each shard and keep the terms that ``min_docs`` documents of
    their language hold.  One row per shard and language: ``counts`` (packed
    again), ``kept`` (how many terms), ``sources`` and how many kept terms
    each has, ``used``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: list[pa.Table] = []
        for batch in batches:
            for value in batch.column(0):
                tables.append(unpacked(value.as_buffer()))
                if sum(map(len, tables)) > GATHERED_ROWS + 2 * len(tables[0]):
                    tables = [added_up(tables)]
        if not tables:
            return
        rows = added_up(tables)
        for lang in rows["lang"].unique().to_pylist():
            own = rows.filter(pc.equal(rows["lang"], lang))
            term = own["term"].combine_chunks().dictionary_encode()
            place = pc.fill_null(term.indices, len(term.dictionary)).to_numpy()
            docs = np.zeros(len(term.dictionary) + 1, np.int64)
            np.add.at(docs, place, pc.fill_null(own["docs"], 0).to_numpy())
            docs[-1] = 0  # no term
            keep = docs[place] >= min_docs
            used = own.set_column(3, "count", pa.array(np.where(keep, pc.fill_null(own["count"], 0).to_numpy(), 0)))
            used = used.group_by("source").aggregate([("count", "sum")])
            counts = packed(own.select(["source", "term", "count"]).filter(pa.array(keep)))
            columns = [[lang], [counts], [int((docs >= min_docs).sum())], [used["source"].to_pylist()], [used["count_sum"].to_pylist()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "counts", "kept", "sources", "used"])

    kinds = [pa.string(), pa.binary(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64())]
    return shards.select("counts").mapInArrow(merge, "lang string, counts binary, kept long, sources array<string>, used array<long>")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / total)``, for totals below 2**53.
    Long division, three digits at a time, keeps all numbers within 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / q)``."""
    return (p - q) ** 2 // q


def shard_parts(counts: np.ndarray, totals: np.ndarray, terms: np.ndarray, top: int) -> Iterator[tuple]:
    """What a shard adds to the audit of its language, as ``(source, other
    source or -1, term or None, value)``.

    ``counts`` has a row per term and a column per source; ``totals`` holds the
    number of kept terms in each source, plus the size of the vocabulary, and
    the whole language's last.
    """
    own = shares(counts, totals[:-1])
    whole = shares(counts.sum(axis=1), totals[-1])
    for s in range(counts.shape[1]):
        p = own[:, s]
        for other, value in enumerate(distance(p[:, None], own).sum(axis=0).tolist()):
            if other != s:
                yield s, other, None, value
        typical = np.flatnonzero((counts[:, s] > 0) & (p > whole))
        value = distance(p[typical], whole[typical])
        for at in np.lexsort((terms[typical], -value))[:top]:
            yield s, -1, terms[typical[at]], int(value[at])


def compared(shards: DataFrame, top: int) -> DataFrame:
    """What the terms of each language add to its audit, from ``lang``,
    ``counts``, ``vocabulary`` (kept terms of the language) and ``totals``, an
    array of ``(source, used)``.

    Shards are put together to as few matrices as ``MATRIX_CELLS`` allows,
    since each matrix gives a row for every pair of sources and typical term.
    """

    def compare(rows: pa.Table) -> pa.Table:
        lang, vocabulary, totals = (rows[c][0].as_py() for c in ("lang", "vocabulary", "totals"))
        names, used = [t["source"] for t in totals], np.array([t["used"] for t in totals], np.int64)
        counts = pa.concat_tables(unpacked(value.as_buffer()) for value in rows["counts"]).unify_dictionaries().combine_chunks()
        source, term = counts["source"].combine_chunks(), counts["term"].combine_chunks().dictionary_encode()
        place = {name: i for i, name in enumerate(names)}
        # The dictionary may name sources of other languages as well.
        column = np.array([place.get(n, -1) for n in source.dictionary.to_pylist()], np.int64)
        matrix = np.zeros((len(term.dictionary), len(names)), np.int64)
        matrix[term.indices.to_numpy(), column[source.indices.to_numpy()]] = counts["count"].to_numpy()
        total = np.maximum(np.append(used, used.sum()) + vocabulary, 1)
        found = list(shard_parts(matrix, total, np.array(term.dictionary.to_pylist(), object), top))
        return pa.table({
            "lang": pa.array([lang] * len(found), pa.string()),
            "source": pa.array([names[s] for s, *_ in found], pa.string()),
            "part": pa.array(["pair" if o >= 0 else "term" for _, o, *_ in found], pa.string()),
            "item": pa.array([names[o] if o >= 0 else t for _, o, t, _ in found], pa.string()),
            "value": pa.array([v for *_, v in found], pa.int64()),
        })

    matrices = F.ceil(F.col("vocabulary") * F.size("totals") / MATRIX_CELLS)
    dealt = shards.select("lang", "counts", "vocabulary", "totals", F.pmod(F.xxhash64("counts"), F.greatest(matrices, F.lit(1))).alias("matrix"))
    return dealt.groupBy("lang", "matrix").applyInArrow(compare, "lang string, source string, part string, item string, value long")


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_docs: int = 3,
                  top: int = 200) -> DataFrame:
    """How each source's words differ from those of the language's other
    sources (``part`` 'pair') and which words are typical of it ('term').

    A language keeps the terms that at least ``min_docs`` of its documents
    hold.  With ``p`` and ``q`` the smoothed shares of a term, in billionths,
    in the source and in what it is compared with, the term's value is
    ``floor((p - q)**2 / q)``.  ``pair`` rows name the other source and the sum
    over all kept terms; ``term`` rows the ``top`` terms of highest value that
    the source uses more than the whole language does.  ``rank`` counts from 1
    per source and part, higher values first, then by ``item``.

    Null languages, sources and texts count as empty ones.  A source without
    terms is compared like any other.
    """
    columns = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = saved(kept_terms(counted_shards(docs.select(*columns), n).repartition(n, "shard"), min_docs), "kept-terms")
    used = shards.select("lang", F.explode(F.arrays_zip("sources", "used")).alias("of")).groupBy("lang", F.col("of.sources").alias("source"))
    totals = used.agg(F.sum("of.used").alias("used")).groupBy("lang").agg(F.collect_list(F.struct("source", "used")).alias("totals"))
    totals = totals.join(shards.groupBy("lang").agg(F.sum("kept").alias("vocabulary")), "lang")
    found = compared(shards.join(totals, "lang"), top)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
