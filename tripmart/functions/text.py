"""Text expressions: white-space trimming, dates mentioned in prose, street segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags: i = any case, U = Unicode classes (so \s matches no-break
# spaces), d = only \n ends a line (as in Python).
_FLAGS = "(?iUd)"


def trim_ws(col: Column) -> Column:
    """Trim surrounding white space of every kind, tabs and no-break spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# English month names, in calendar order; a date mention names the month in full.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Month name, white space, 1-2 digit day, optional ordinal suffix, optional comma,
# white space, 4-digit year; any letter case.
DATE_MENTION = (
    _FLAGS + "(" + "|".join(MONTH_NAMES) + r")\s+(\d{1,2})(?:st|nd|rd|th)?,?\s+(\d{4})"
)


def mentioned_dates(text: Column) -> Column:
    """``array<date>`` of the valid dates mentioned in ``text``, in text order.

    Impossible dates such as February 30 are dropped; repeats are kept.
    """
    months = F.array(*[F.lit(m.lower()) for m in MONTH_NAMES])
    pattern = F.lit(DATE_MENTION)

    def to_date(m: Column) -> Column:
        month = F.array_position(months, F.lower(F.regexp_extract(m, DATE_MENTION, 1)))
        day = F.regexp_extract(m, DATE_MENTION, 2)
        year = F.regexp_extract(m, DATE_MENTION, 3)
        iso = F.concat_ws("-", year, month.cast("string"), day)
        d = F.try_to_date(iso, "y-M-d")
        return F.when(year.cast("int") >= 1, d)

    found = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), pattern, F.lit(0)), to_date)
    return F.filter(found, lambda d: d.isNotNull())


def first_last_count(dates: Column) -> tuple[Column, Column, Column]:
    """First and last element (text order, not min/max) and the count of a date array."""
    return (
        F.try_element_at(dates, F.lit(1)),
        F.try_element_at(dates, F.lit(-1)),
        F.size(dates).cast("int"),
    )


# Street, 'between' in any case, from-street, 'and', to-street; the street and the
# from-street as short as possible.
SEGMENT = _FLAGS + r"^(.+?)\s+between\s+(.+?)\s+and\s+(.+?)$"


def segment_parts(text: Column) -> dict[str, Column]:
    """Split ``X between Y and Z``; unsplit text keeps the whole text as the street."""
    is_split = F.coalesce(text.rlike(SEGMENT), F.lit(False))
    return {
        "street_name": F.when(is_split, trim_ws(F.regexp_extract(text, SEGMENT, 1))).otherwise(text),
        "from_street": F.when(is_split, trim_ws(F.regexp_extract(text, SEGMENT, 2))),
        "to_street": F.when(is_split, trim_ws(F.regexp_extract(text, SEGMENT, 3))),
        "is_split": is_split,
    }


def content_key(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined with '|'; NULL parts are skipped."""
    return F.sha2(F.concat_ws("|", *parts), 256)
