"""Column expressions shared by the entry, lookup and merge operators.

Every function here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# White space stripped around lookup keys: every Unicode white-space character
# plus the four information separators U+001C..U+001F, which Python's
# ``str.strip`` also removes.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, keeping inner spaces."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def normalize_email(c: Column | str) -> Column:
    """Lookup key for people: stripped, then lower-cased by Unicode rules."""
    return F.lower(strip_space(c))


def normalize_name(c: Column | str) -> Column:
    """Lookup key for projects: stripped, case kept."""
    return strip_space(c)


def entry_key(id_primary: Column | str = "_id", id_fallback: Column | str = "id") -> Column:
    """Entry id: ``_id`` unless null or empty, else ``id``, else ``''``."""
    return F.coalesce(F.nullif(col_of(id_primary), F.lit("")), col_of(id_fallback), F.lit(""))


def entry_key_or_null(id_primary: Column | str = "_id", id_fallback: Column | str = "id") -> Column:
    """First non-empty of the two id fields, or NULL when neither has one."""
    return F.coalesce(F.nullif(col_of(id_primary), F.lit("")), F.nullif(col_of(id_fallback), F.lit("")))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp, honouring ``Z`` or an offset; NULL if unparseable."""
    return F.try_to_timestamp(col_of(c))


def entry_date(start: Column | str, as_of_date: Column) -> Column:
    """The date written before the first ``T`` of the start text, with no zone shift.

    A missing or empty start falls back to the run clock's date.
    """
    s = col_of(start)
    own = F.try_to_date(F.substring_index(s, "T", 1), "yyyy-MM-dd")
    return F.when(s.isNull() | (s == ""), as_of_date).otherwise(own)


def duration_minutes(seconds: Column | str) -> Column:
    """Whole minutes, truncated toward zero as Python's ``int(s / 60)``; NULL gives 0."""
    s = F.coalesce(col_of(seconds).cast("bigint"), F.lit(0).cast("bigint"))
    # -90 seconds give -1 minute, not -2.
    return F.when(s >= 0, F.floor(s / 60)).otherwise(-F.floor(-s / 60)).cast("bigint")


def hours_hundredths(seconds: Column | str) -> Column:
    """Whole hundredths of an hour that ``round(seconds / 3600, 2)`` gives in Python.

    Python rounds the exact binary value of the double quotient. Away from the
    ties (``seconds % 36 == 18``) that equals ``floor((s + 18) / 36)``. On a tie the
    double ``x = s / 3600`` sits just above or below the decimal midpoint; the
    sign of ``x * 3600 - s``, computed exactly with Dekker's split product,
    tells which way, and an exact tie rounds to even.
    """
    s = F.coalesce(col_of(seconds).cast("bigint"), F.lit(0).cast("bigint"))
    a = F.abs(s)
    base = F.floor(a / 36).cast("bigint")  # whole hundredths below the value
    x = a.cast("double") / F.lit(3600.0)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(3600.0) - a.cast("double")) + lo * F.lit(3600.0)
    tie_up = F.when(err > 0, F.lit(1)).when(err < 0, F.lit(0)).otherwise(base % 2)
    h = F.when(a % 36 == 18, base + tie_up).otherwise(F.floor((a + 18) / 36).cast("bigint"))
    return (F.signum(s).cast("bigint") * h).cast("bigint")


def duration_hours(seconds: Column | str) -> Column:
    """Hours rounded to two decimals exactly as Python's ``round`` does; NULL gives 0.0."""
    return hours_hundredths(seconds).cast("double") / F.lit(100.0)


def hundredths_to_hours(total_hundredths: Column) -> Column:
    """Exact sum of two-decimal hours: whole hundredths back to a double."""
    return F.coalesce(total_hundredths, F.lit(0)).cast("double") / F.lit(100.0)


def tag_names(tags: Column | str) -> Column:
    """Tag structs to their names in order; a nameless tag is ``''``, no list is ``[]``."""
    t = col_of(tags)
    names = F.transform(t, lambda x: F.coalesce(x.getField("name"), F.lit("")))
    return F.coalesce(names, F.array().cast("array<string>"))


def first_element(arr: Column | str) -> Column:
    """First element of a list, NULL when the list is empty or NULL; never fails."""
    return F.get(col_of(arr), 0)


def struct_to_json(c: Column | str) -> Column:
    """Compact JSON text of a struct with NULL fields written out as ``null``."""
    return F.to_json(col_of(c), {"ignoreNullFields": "false"})


def safe_cast(c: Column | str, data_type: DataType | str) -> Column:
    """Cast that yields NULL for values that cannot be converted."""
    return col_of(c).try_cast(data_type)


def audit_created(start_time: Column, as_of: Column) -> Column:
    return F.coalesce(start_time, as_of)


def audit_updated(start_time: Column, end_time: Column, as_of: Column) -> Column:
    """When the work ended, else started, else the run clock; not an edit time."""
    return F.coalesce(end_time, start_time, as_of)


def arrival_order(*cols: str) -> list[Column]:
    """Ascending sort keys for arrival order, ``(pulled_at, pull_id, page, pos)`` by default."""
    names = cols or ("pulled_at", "pull_id", "page", "pos")
    return [F.col(n).asc() for n in names]
