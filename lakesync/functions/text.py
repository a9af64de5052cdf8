"""Column expressions that clean and reshape text.

Every function takes a column name or a Column and returns a Column, so it
runs inside Spark's generated code on the executors, never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest free text kept in a trusted table (after cleaning).
TRUSTED_TEXT_LIMIT = 15000
# Longest text cell the warehouse bulk loader accepts.
LOADER_TEXT_LIMIT = 16380

_MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """NULL where the value is the empty string."""
    return F.nullif(col_of(c), F.lit(""))


def _without_pipes(c: Column) -> Column:
    return F.replace(c, F.lit("|"), F.lit(""))


def clean_text(c: str | Column, limit: int = TRUSTED_TEXT_LIMIT) -> Column:
    """Free text made safe for a pipe-delimited table.

    Each CR, LF and TAB becomes one space, pipes are removed, outer spaces are
    trimmed and the text is cut to ``limit`` characters (trimmed again, so the
    result never ends in a space and cleaning twice changes nothing).
    """
    c = col_of(c)
    for blank in "\r\n\t":
        c = F.replace(c, F.lit(blank), F.lit(" "))
    return F.trim(F.substring(F.trim(_without_pipes(c)), 1, limit))


def clean_string(c: str | Column) -> Column:
    """Value as text with pipes removed and outer spaces trimmed."""
    return F.trim(_without_pipes(col_of(c).cast("string")))


def strip_delimiters(c: str | Column) -> Column:
    """Delete every pipe, CR and LF (no replacement), then trim outer spaces."""
    return F.trim(F.regexp_replace(col_of(c), r"[|\r\n]", ""))


def digits_only(c: str | Column) -> Column:
    """Keep only the characters 0-9, in order (leading zeros stay)."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def strip_outer_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind (space, tab, CR, LF)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+\z", "")


def strip_truncate(c: str | Column, limit: int = LOADER_TEXT_LIMIT) -> Column:
    """Strip outer whitespace, then keep the first ``limit`` characters."""
    return F.substring(strip_outer_whitespace(c), 1, limit)


def clean_quoted_text(c: str | Column, limit: int = LOADER_TEXT_LIMIT) -> Column:
    """Text safe inside a double-quoted export field.

    Each CR, LF and TAB becomes one space (CR LF gives two), double quotes are
    removed, and the text is cut to ``limit`` characters. No trimming.
    """
    c = F.regexp_replace(col_of(c), r"[\r\n\t]", " ")
    c = F.replace(c, F.lit('"'), F.lit(""))
    return F.substring(c, 1, limit)


def is_integer_text(c: str | Column) -> Column:
    return col_of(c).rlike(r"^[+-]?[0-9]+$")


def int_or_blank(c: str | Column) -> Column:
    """Canonical integer text, or '' when the text is not a 64-bit integer.

    Outer whitespace is ignored and an optional sign is accepted, so ' 007 '
    gives '7' and '-0' gives '0'; '1.0', 'True', '' and NULL give ''.
    """
    s = strip_outer_whitespace(col_of(c).cast("string"))
    as_long = F.when(is_integer_text(s), s.try_cast("bigint"))
    return F.coalesce(as_long.cast("string"), F.lit(""))


def to_long_or_null(c: str | Column) -> Column:
    """Text made only of digits as bigint; else NULL, also with a sign, spaces or a line break."""
    s = col_of(c).cast("string")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))


def normalize_datetime_text(c: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' for text holding such a date-time, else NULL.

    A 'T' separator and a fractional second are accepted; the fraction is
    dropped. The value must be a real calendar instant.
    """
    pattern = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d+)?\z"
    c = col_of(c)
    text = F.concat(F.regexp_extract(c, pattern, 1), F.lit(" "), F.regexp_extract(c, pattern, 2))
    valid = c.rlike(pattern) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(valid, text)


def split_compact_date(c: str | Column) -> dict[str, Column]:
    """Year, month and day text of a compact yyyyMMdd value (no validation)."""
    c = col_of(c)
    return {
        "year": F.substring(c, 1, 4),
        "month": F.substring(c, 5, 2),
        "day": F.substring(c, 7, 2),
    }


def file_base_name(c: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.element_at(F.split(col_of(c), "/"), -1)


def truncate_millis(c: str | Column) -> Column:
    """Cut a timestamp to whole milliseconds (never rounds up)."""
    return F.date_trunc("millisecond", col_of(c))


def utc_date(c: str | Column) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col_of(c))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(c: str | Column) -> Column:
    """UTC calendar day of a timestamp as 'yyyy-MM-dd' text."""
    return utc_date(c).cast("string")


def epoch_seconds(c: str | Column) -> Column:
    """Whole UTC epoch seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(col_of(c)) / F.lit(1_000_000)).cast("bigint")


def landing_day(path: str | Column) -> Column:
    """'yyyy-MM-dd' of the first yyyy/MM/dd/ folder run in a landing path, else NULL."""
    found = F.regexp_extract_all(col_of(path), F.lit(r"(?:^|/)(\d{4}/\d{2}/\d{2})/"), 1)
    return F.replace(F.get(found, 0), F.lit("/"), F.lit("-"))


def day_folder(day: str) -> str:
    """The yyyy/MM/dd folder of a 'yyyy-MM-dd' day."""
    y, m, d = day.split("-")
    return f"{y}/{m}/{d}"
