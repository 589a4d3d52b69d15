"""Release-date text to ``date``.

The feed writes dates in many shapes. The text is trimmed, ``.`` and ``/``
become ``-``, and when it holds a space but no letter it is cut at the first
space (dropping a time of day). Then these readings are tried in order, each
of which must match the whole text:

1. year-month-day          ``2003-4-5``
2. month-day-year          ``4-5-2003``   (ambiguous dates are month first)
3. full month name          ``March 7, 1970``
4. short month name         ``mar 7, 1970``
5. day-month-year          ``25-04-2003``

Month and day take one or two digits and years four. A reading that gives an
impossible date, or a date after ``as_of``, is skipped and the next is tried;
no fitting reading gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinegrain.functions.literals import let
from cinegrain.functions.text import strip_space

# English month names, January to December, and their three-letter forms.
_FULL_MONTHS = ["january", "february", "march", "april", "may", "june", "july",
                "august", "september", "october", "november", "december"]
_SHORT_MONTHS = [name[:3] for name in _FULL_MONTHS]

_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_XYZ = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"


def _named(names: list[str]) -> str:
    return r"^(?i)(" + "|".join(names) + r")\s+([0-9]{1,2}),\s+([0-9]{4})$"


def _month_number(name: Column, names: list[str]) -> Column:
    lowered = F.lower(name)
    expr = None
    for number, month in enumerate(names, start=1):
        expr = (F.when(lowered == month, F.lit(number)) if expr is None
                else expr.when(lowered == month, F.lit(number)))
    return expr


def _make_date(year: Column, month: Column, day: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", year.cast("int"), month.cast("int"), day.cast("int"))
    return F.when(year.cast("int") >= 1, F.try_to_date(text, "yyyy-MM-dd"))


def _group(text: Column, pattern: str, index: int) -> Column:
    return F.regexp_extract(text, pattern, index)


def _reading(text: Column, pattern: str, year: int, month: int, day: int) -> Column:
    return F.when(
        text.rlike(pattern),
        _make_date(_group(text, pattern, year), _group(text, pattern, month), _group(text, pattern, day)),
    )


def _named_reading(text: Column, names: list[str]) -> Column:
    pattern = _named(names)
    month = _month_number(_group(text, pattern, 1), names)
    return F.when(text.rlike(pattern),
                  _make_date(_group(text, pattern, 3), month, _group(text, pattern, 2)))


def normalize_date_text(raw: Column) -> Column:
    def without_time(text: Column) -> Column:
        return F.when(text.rlike("(?U)\\p{L}"), text).otherwise(F.substring_index(text, " ", 1))

    return let(F.translate(strip_space(raw), "./", "--"), without_time)


def standardize_date(raw: Column, as_of: Column | str | dt.date | None = None) -> Column:
    """The first reading of ``raw`` that gives a real date not after ``as_of``
    (default: today)."""
    if as_of is None:
        limit = F.current_date()
    elif isinstance(as_of, Column):
        limit = as_of
    else:
        limit = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))

    def first_reading(text: Column) -> Column:
        readings = [
            _reading(text, _YMD, 1, 2, 3),
            _reading(text, _XYZ, 3, 1, 2),
            _named_reading(text, _FULL_MONTHS),
            _named_reading(text, _SHORT_MONTHS),
            _reading(text, _XYZ, 3, 2, 1),
        ]
        return F.coalesce(*[let(reading, lambda date: F.when(date <= limit, date)) for reading in readings])

    return let(normalize_date_text(raw), first_reading)
