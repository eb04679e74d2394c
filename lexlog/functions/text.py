"""Column expressions for words: tokenizing, byte length and code-unit order.

Everything here is a built-in Spark expression, so it runs inside the JVM and
inside whole-stage code generation wherever Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a run of anything but the five separators space, tab, line feed,
# carriage return and form feed. Vertical tab (U+000B) and no-break space
# (U+00A0) are word characters.
WORD_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(line: Column | str) -> Column:
    """All words of a line, in order, as an array; NULL for a NULL line.

    A word is a maximal run of characters other than the five separators, kept
    exactly as written: case, punctuation and every other character stay.
    """
    return F.regexp_extract_all(_col(line), F.lit(WORD_PATTERN), 0)


def has_word(line: Column | str) -> Column:
    """True when the line holds at least one word."""
    return _col(line).rlike(r"[^ \t\n\r\f]")


def byte_length(word: Column | str) -> Column:
    """Length of the UTF-8 encoding in bytes, not characters."""
    return F.octet_length(_col(word))


def utf16_key(s: Column | str) -> Column:
    """Sort key giving UTF-16 code-unit order (Java's String.compareTo).

    Spark compares strings by UTF-8 bytes, which differs from UTF-16 order only
    when a character above U+FFFF meets one in U+E000..U+FFFF.
    """
    return F.encode(_col(s), "UTF-16BE")


def ascii_lower(s: Column | str) -> Column:
    """Turns ASCII A-Z into a-z and leaves every other character alone."""
    return F.translate(_col(s), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
