"""Strict reading of dates as people type them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
          "december"]
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def _either(names: list[str]) -> str:
    """A pattern for full names or their first three letters."""
    return "|".join(f"{name[:3]}(?:{name[3:]})?" if len(name) > 3 else name for name in names)


def month_number(name: Column) -> Column:
    """1 to 12 for an English month, in full or by its first three letters, in any case; else null."""
    name = F.lower(F.trim(name))
    return F.coalesce(*(F.when(name.isin(month, month[:3]), F.lit(i)) for i, month in enumerate(MONTHS, 1)))


def typed_date(text: Column) -> Column:
    """The date in a text that holds nothing else; null for other texts and for days that don't exist.

    Reads day month year and month day year with an English month, MM/DD/YYYY and
    YYYY-MM-DD. Case, commas, spaces, a leading weekday, ``the``, ``of`` and the
    ending of an ordinal number don't matter. The weekday need not be right.
    """
    plain = F.regexp_replace(F.lower(text), ",", " ")
    plain = F.regexp_replace(plain, rf"^\s*(?:{_either(WEEKDAYS)})\b", " ")
    plain = F.trim(F.regexp_replace(F.regexp_replace(plain, r"\b(?:the|of)\b", " "), r"\s+", " "))
    month, day = f"({_either(MONTHS)})", r"(\d{1,2})(?:st|nd|rd|th)?"
    found = []
    for pattern, order in ((rf"^{day} {month} (\d{{4}})$", (3, 2, 1)), (rf"^{month} {day} (\d{{4}})$", (3, 1, 2)),
                           (r"^(\d{2})/(\d{2})/(\d{4})$", (3, 1, 2)), (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3))):
        y, m, d = (F.regexp_extract(plain, pattern, i) for i in order)
        iso = F.format_string("%s-%02d-%02d", y, F.coalesce(month_number(m), m.try_cast("int")), d.try_cast("int"))
        found.append(F.when(plain.rlike(pattern), F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date")))
    return F.coalesce(*found)
