"""Column expressions shared by every job."""

from auditflow.functions.text import (
    WHITESPACE,
    action_key,
    first_sentence,
    host_line,
    normalize_text,
    strip_ws,
    tokens,
)

__all__ = [
    "WHITESPACE",
    "action_key",
    "first_sentence",
    "host_line",
    "normalize_text",
    "strip_ws",
    "tokens",
]
