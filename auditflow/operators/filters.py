"""Account predicates, defaults and required fields.

Filters run on the raw columns, before any default is filled, so an exact
account match stays a plain (nested) equality that Parquet evaluates in the
scan, and a default can never make a row match.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow import UNKNOWN
from auditflow.functions.text import action_key, first_sentence, tokens


def account_is(value: str, field: str = "user_name") -> Column:
    """Exact, case-sensitive match: no trimming and no token matching."""
    return F.col(field) == F.lit(value)


def account_matches(text: str, field: str = "user_name") -> Column:
    """Analysed-field match: the value shares at least one token with ``text``."""
    return F.coalesce(F.arrays_overlap(tokens(field), tokens(F.lit(text))), F.lit(False))


def term_filter(df: DataFrame, value: str = "sa", field: str = "user_name") -> DataFrame:
    return df.where(account_is(value, field))


def match_filter(df: DataFrame, text: str = "sa", field: str = "user_name", analyzed: bool = True) -> DataFrame:
    """Token match on an analysed field; on a keyword field (``analyzed``
    false) it is the exact match."""
    return df.where(account_matches(text, field) if analyzed else account_is(text, field))


def must_filter(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of clauses; a null in any clause fails it."""
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, predicates))


def code_in(codes: Iterable[int], field: str = "event_id") -> Column:
    return F.col(field).isin(sorted(set(codes)))


def fill_defaults(df: DataFrame, unknown: str = UNKNOWN, columns: Iterable[str] = ("host", "user_name", "message")) -> DataFrame:
    """Missing host or account becomes the placeholder, missing message ''."""
    defaults = {"host": F.lit(unknown), "user_name": F.lit(unknown), "message": F.lit("")}
    return df.withColumns({c: F.coalesce(F.col(c), defaults[c]) for c in columns})


REQUIRED_ORDER = ("host", "user_name", "message")


def require_fields(df: DataFrame, required: Iterable[str] = ("host", "message")) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected).  A field is missing when it is null
    ('' is present).  Rejected rows carry ``reason``: the missing required
    fields joined by ',' in the order host, user_name, message."""
    required = [c for c in REQUIRED_ORDER if c in set(required)]
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason") == "").drop("reason")
    rejected = tagged.where(F.col("reason") != "")
    return valid, rejected


def with_short_message(df: DataFrame, source: str = "message") -> DataFrame:
    return df.withColumn("short_message", first_sentence(source))


def with_action_key(df: DataFrame, source: str = "short_message") -> DataFrame:
    return df.withColumn("action_key", action_key(source))


def account_actions(log: DataFrame, account: str = "sa") -> DataFrame:
    """Exact-account rows with host and message defaulted and the short
    message derived: the common input of the action jobs."""
    return with_short_message(fill_defaults(term_filter(log, account), columns=("host", "message")))
