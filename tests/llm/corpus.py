"""Small document tables for the tests; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, score int"
WORDS = {"en": "the of and to in harbour river stone", "de": "der die und nicht ist straße brücke über", "fr": "le la et les des été rivière à"}


def prose(rng: random.Random, lang: str = "en", words: int = 60) -> str:
    return " ".join(rng.choices(WORDS[lang].split(), k=words)).capitalize() + "."


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text[, lang[, source]]); the last two columns share
    their names with columns that operators return."""
    rows = [(*t, *[None] * (4 - len(t)), "clash", 1) for t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column, empty, blank, very long and repeated texts."""
    rng = random.Random(5)
    long = prose(rng, words=30_000)
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, long), (5, long), (6, "a"), (6, "a"), (7, " \u0085"), (8, "<|endoftext|>"), (9, "a\x1cb \n\n c")]
    return documents(spark, [*rows, (None, "no key", "en", "s"), *[(20 + i, prose(rng), "en", "s") for i in range(5)]])
