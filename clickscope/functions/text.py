"""Scalar column expressions with the string semantics of the JVM click jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that a JVM String.trim() removes: every code point up to and including U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# A whole signed decimal integer: optional sign, then ASCII digits only.
SIGNED_DECIMAL = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c) -> Column:
    """Strip every character up to U+0020 from both ends (tabs, CR, NUL...), not U+00A0 or U+FEFF."""
    return F.btrim(_col(c), F.lit(JAVA_TRIM_CHARS))


def split_on_space(c) -> Column:
    """Split a line on the single character U+0020 the way String.split(" ") does.

    Leading and inner empty tokens are kept and trailing ones dropped; an empty line gives one
    empty token and a line of only spaces gives none. Tabs and other white space stay in tokens.
    """
    line = _col(c)
    body = F.rtrim(line)  # rtrim without a set strips U+0020 only
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(body == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def signed_long(c) -> Column:
    """Parse text as a signed 64-bit decimal integer; null unless it is one exactly.

    Accepts an optional leading '+' or '-' and ASCII digits, with leading zeros; rejects
    fractions, exponents, unit suffixes, white space and values outside the 64-bit range.
    """
    text = _col(c)
    return F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("bigint"))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count two; null stays null."""
    # UTF-16BE spends exactly two bytes per code unit.
    return F.floor(F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def java_timestamp_text(ms, tz: str = "UTC") -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.f`` in zone ``tz``.

    The fraction is the milliseconds with trailing zeros removed but one digit kept, as
    java.sql.Timestamp prints it: 1000 gives ``...:01.0``, 3500 ``...:03.5``, 3123 ``...:03.123``.
    Relies on a UTC session zone (see ``session.prepare``).
    """
    instant = F.timestamp_millis(_col(ms))
    local = instant if tz.upper() == "UTC" else F.from_utc_timestamp(instant, tz)
    return F.regexp_replace(F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSS"), "0{1,2}$", "")


def _text_or_null(c) -> Column:
    return F.coalesce(_col(c), F.lit("null"))


def render_event(user="user", url="url", ts_ms="ts_ms", tz: str = "UTC") -> Column:
    """``Event{user='U', url='L', timestamp=T}``, with 'null' for a missing user or url."""
    return F.concat(
        F.lit("Event{user='"), _text_or_null(user),
        F.lit("', url='"), _text_or_null(url),
        F.lit("', timestamp="), java_timestamp_text(ts_ms, tz),
        F.lit("}"),
    )


def render_url_view_count(url="url", count="view_count", start="window_start_ms",
                          end="window_end_ms", tz: str = "UTC") -> Column:
    """``UrlViewCount{url='L', count=N, windowStart=S, windowEnd=E}`` with bounds as timestamps."""
    return F.concat(
        F.lit("UrlViewCount{url='"), _text_or_null(url),
        F.lit("', count="), _col(count).cast("string"),
        F.lit(", windowStart="), java_timestamp_text(start, tz),
        F.lit(", windowEnd="), java_timestamp_text(end, tz),
        F.lit("}"),
    )
