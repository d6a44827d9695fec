"""Column expressions for text: tokenizing, trimming, strict number parsing and labels.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that String.trim() removes: U+0000 to U+0020 inclusive.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column, sep: str = " ") -> Column:
    """Array of tokens of ``line`` split at each occurrence of the literal ``sep``.

    Follows the JVM's ``String.split`` on a single literal separator: leading and inner empty
    tokens are kept, trailing empty tokens are dropped, an empty line gives one empty token and a
    line made only of separators gives none. A null line gives null (no tokens once exploded).
    Tabs, case and Unicode are left as written.
    """
    c = _col(line)
    quoted = re.escape(sep)
    if sep == " ":
        stripped = F.rtrim(c)  # rtrim removes trailing U+0020 only
    else:
        stripped = F.regexp_replace(c, f"(?:{quoted})+$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def java_trim(c: str | Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (tabs and controls included)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def strict_int(c: str | Column, allow_minus: bool = True) -> Column:
    """Parse an int only when the text is an optional minus sign and decimal digits in range.

    No padding, plus sign or other characters are accepted; anything else gives null.
    """
    c = _col(c)
    pattern = r"^-?[0-9]+\z" if allow_minus else r"^[0-9]+\z"
    return F.when(c.rlike(pattern), c.try_cast("int"))


def digits_int(c: str | Column) -> Column:
    """Parse an int from decimal digits surrounded by optional spaces (U+0020); else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def field(c: str | Column, sep: str, index: int) -> Column:
    """Field ``index`` (0-based) of ``c`` split at the literal ``sep``, no quoting; null if absent."""
    return F.get(F.split(_col(c), re.escape(sep), -1), index)


def label(prefix: str, c: str | Column) -> Column:
    """``prefix`` followed by the value; a null value prints as ``null`` like string concatenation."""
    return F.concat(F.lit(prefix), F.coalesce(_col(c).cast("string"), F.lit("null")))


def utf16_length(c: str | Column) -> Column:
    """Length in UTF-16 code units (characters outside the BMP count twice)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("bigint")
