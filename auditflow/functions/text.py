"""Text expressions, all native Spark ``Column`` code (no Python UDF).

Spark's ``trim`` removes only the ASCII space, and regex ``\\s`` misses most of
Unicode's white space, so stripping uses ``btrim`` with an explicit set that
equals the characters Python's ``str.strip()`` removes.  Spark's ``lower``
already agrees with Python's ``str.lower()`` (Cyrillic, dotted capital I and
final sigma included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# U+200B (zero-width space) is deliberately not among them.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator of analysed-field tokens: anything but a letter, digit or '_'.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def first_sentence(c: Column | str) -> Column:
    """Short message: the text before the first '.', stripped.

    Any dot ends the sentence, also one inside an address or path, and a
    leading dot gives ''.  Text without a dot is returned unchanged, padding
    included.  Null stays null.
    """
    c = _col(c)
    return F.when(c.contains("."), strip_ws(F.substring_index(c, ".", 1))).otherwise(c)


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then strip; inner white space is kept."""
    return strip_ws(F.lower(_col(c)))


def action_key(c: Column | str) -> Column:
    """Case-insensitive action key of a short message."""
    return normalize_text(c)


def tokens(c: Column | str) -> Column:
    """Tokens of an analysed text field: lower-cased, split at non-word
    characters, empty pieces dropped.  Null stays null."""
    parts = F.split(F.lower(_col(c)), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != F.lit(""))


def host_line(host: Column | str, user: Column | str) -> Column:
    """One body line of the host report."""
    return F.concat(F.lit("Хост: "), _col(host), F.lit(", Пользователь: "), _col(user))
