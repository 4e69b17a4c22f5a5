"""Column expressions for reading raw log lines and typing their values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen with no Python in the hot path. ANSI mode is on in Spark 4, so values
are checked with patterns and converted with try_cast; nothing relies on a
filter running before a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest epoch second whose UTC+8 date lies in years 1..9999.
MIN_EVENT_SECONDS = -62135625600
MAX_EVENT_SECONDS = 253402271999

# A decimal number with optional sign, fraction and exponent. Surrounding
# control characters and spaces (code points up to U+0020) are ignored, as a
# Java number parser would trim them.
DECIMAL_NUMBER_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*$"

# Optionally signed ASCII digits, nothing else, not even a closing line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_line(line: Column) -> Column:
    """Split a line on tabs, dropping trailing empty values the way Java's
    String.split does, while keeping leading and interior empty values."""
    return F.split(F.regexp_replace(line, r"\t+$", ""), "\t")


def record_type_from_name(filename: Column) -> Column:
    """Text of a file name before its first underscore, or the whole name."""
    return F.substring_index(filename, "_", 1)


def is_decimal_number(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def parse_double(text: Column) -> Column:
    """A double from decimal or exponent text; anything else is null."""
    return F.when(is_decimal_number(text), F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "").try_cast("double"))


def parse_long(text: Column) -> Column:
    """An integer from optionally signed digits; anything else (including
    fractions, spaces and overflow) is null."""
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    return F.when(F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False)), text.try_cast("int"))


def parse_value(text: Column, type_name: str) -> Column:
    """Convert one text value to the type a spec declares for it."""
    if type_name == "string":
        return text
    if type_name == "long":
        return parse_long(text)
    if type_name == "double":
        return parse_double(text)
    if type_name == "int":
        return parse_int(text)
    raise ValueError(type_name)


def event_seconds(text: Column) -> Column:
    """Event time in epoch seconds when it is well formed and in range, else null."""
    t = parse_long(text)
    return F.when(t.between(MIN_EVENT_SECONDS, MAX_EVENT_SECONDS), t)


# SQL-text forms of the same rules, for expressions generated in bulk from a
# spec (one JVM call per column instead of one per operator).

def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_item(container: str, name: str) -> str:
    """`container[name]`, for a map or a struct column."""
    return f"{container}[{sql_string(name)}]"


def sql_string_array(names) -> str:
    return "array(" + ", ".join(sql_string(n) for n in names) + ")"


def sql_parse_value(text: str, type_name: str) -> str:
    """SQL of parse_value for the text expression `text`."""
    if type_name == "string":
        return text
    if type_name == "long":
        return f"CASE WHEN {text} RLIKE {sql_string(INTEGER_PATTERN)} THEN try_cast({text} AS BIGINT) END"
    if type_name == "int":
        return f"CASE WHEN {text} RLIKE {sql_string(INTEGER_PATTERN)} THEN try_cast({text} AS INT) END"
    if type_name == "double":
        trimmed = f"regexp_replace({text}, {sql_string(r'^[\x00-\x20]+|[\x00-\x20]+$')}, '')"
        return f"CASE WHEN {text} RLIKE {sql_string(DECIMAL_NUMBER_PATTERN)} THEN try_cast({trimmed} AS DOUBLE) END"
    raise ValueError(type_name)


def sql_event_seconds(text: str) -> str:
    t = sql_parse_value(text, "long")
    return f"CASE WHEN ({t}) BETWEEN {MIN_EVENT_SECONDS} AND {MAX_EVENT_SECONDS} THEN ({t}) END"
