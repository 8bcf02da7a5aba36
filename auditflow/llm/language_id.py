"""Language identification by multinomial naive Bayes over character n-grams.

Every n-gram of one to three characters is hashed into a fixed number of
buckets, so the model is a matrix of bounded size: buckets x languages of log
probabilities.  It is broadcast, and a batch of texts is scored by gathering
the matrix rows of its n-grams and summing them per text.

A text that is null or has no letter gets the language ``und`` with score 0;
so does every text when no labelled text exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
UNKNOWN_LANGUAGE = "und"
# Texts of a batch are scored in runs of about this many characters.
RUN_CHARS = 1 << 20
# Odd multipliers that spread character codes over 32 bits.
SPREAD = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def ngram_buckets(codes: np.ndarray) -> list[np.ndarray]:
    """Bucket of the 1-, 2- and 3-gram that starts at each character (the
    arrays have the same length; the end is padded with zeros)."""
    padded = np.concatenate([codes, np.zeros(2, np.uint32)])
    n, shift = len(codes), np.uint32(32 - BUCKET_BITS)
    found, value = [], np.zeros(n, np.uint32)
    for order, spread in enumerate(SPREAD):
        value = (value ^ padded[order : order + n]) * spread
        value ^= value >> np.uint32(15)
        found.append(((value * SPREAD[0]) >> shift).astype(np.int32))
    return found


def character_runs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, character codes, start of each text) for runs of texts.
    Texts are lower-cased and set apart by two zeros, so no n-gram holds
    letters of two texts."""
    at = 0
    while at < len(texts):
        first, size, parts = at, 0, []
        while at < len(texts) and (not parts or size < RUN_CHARS):
            parts.append((texts[at] or "").lower() + "\0\0")
            size += len(parts[-1])
            at += 1
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0] + [len(p) for p in parts[:-1]])
        yield first, codes, starts


def sample_by_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, chosen by a hash of ``key``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, most / n))])
    unit = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(unit < share[F.col(label)])


class LanguageModel:
    """Log probabilities of hashed n-grams under each language."""

    def __init__(self, languages: list[str], log_probability: np.ndarray, prior: np.ndarray):
        self.languages, self.log_probability, self.prior = languages, log_probability, prior

    def posterior(self, texts: list[str | None]) -> np.ndarray:
        """Probability of each language (columns) for each text (rows)."""
        total = np.tile(self.prior, (len(texts), 1))
        for first, codes, starts in character_runs(texts):
            grams = ngram_buckets(codes)
            for k in range(len(self.languages)):
                row = self.log_probability[k]
                at_char = row[grams[0]] + row[grams[1]]
                at_char += row[grams[2]]
                at_char[codes == 0] = 0
                total[first : first + len(starts), k] += np.add.reduceat(at_char, starts, dtype=np.float64)
        total -= total.max(axis=1, keepdims=True)
        odds = np.exp(total)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                       max_per_language: int = 4000, smoothing: float = 0.2) -> LanguageModel | None:
    """Learn from a hash sample of about ``max_per_language`` labelled texts
    of each language; None if there is no labelled text.  Rows with a null
    text or language are left out."""
    rows = labelled.select(key, text, language).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = sample_by_label(rows, language, key, max_per_language).select(language, text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, texts = (c.to_pylist() for c in batch.columns)
            for name in dict.fromkeys(labels):
                table = tables.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                for _, codes, _ in character_runs([t for t, x in zip(texts, labels) if x == name]):
                    for grams in ngram_buckets(codes):
                        table += np.bincount(grams[codes != 0], minlength=len(table))
        for name, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(table[used])],
                                             ["language", "bucket", "n"])

    # The sample is small at any corpus size: few tasks keep the counts short.
    counts = (
        sample.repartition(6)
        .mapInArrow(count, "language string, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    if counts.empty:
        return None
    languages = sorted(counts["language"].unique())
    table = np.zeros((len(languages), 1 << BUCKET_BITS))
    table[np.searchsorted(languages, counts["language"]), counts["bucket"]] = counts["n"]
    seen = int((table.sum(axis=0) > 0).sum())
    probability = (table + smoothing) / (table.sum(axis=1, keepdims=True) + smoothing * (seen + 1))
    return LanguageModel(languages, np.log(probability).astype(np.float32), np.full(len(languages), -np.log(len(languages))))


def predict_language(texts: DataFrame, model: LanguageModel | None, text: str = "text") -> Column:
    """Column ``struct<lang, score>``: the likeliest language of the whole
    text and its probability."""
    kind = "struct<lang: string, score: double>"
    unknown = F.struct(F.lit(UNKNOWN_LANGUAGE).alias("lang"), F.lit(0.0).alias("score")).cast(kind)
    if model is None:
        return unknown
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def classify(column: pa.Array) -> pa.Array:
        odds = shared.value.posterior(column.to_pylist())
        best = odds.argmax(axis=1)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(odds[np.arange(len(best)), best], pa.float64())], ["lang", "score"])

    return F.when(F.col(text).rlike(r"\p{L}"), classify(F.col(text))).otherwise(unknown)
