"""Fieldwork dates parsed from free-text periods such as ``May - June 1995``.

The start year is the first 4-digit number, minus one when the text holds only one
year and the months wrap (``December - January 2005``); the end year is the last
4-digit number. The fieldwork runs from day 1 of the first month to day 28 of the
last, and ``mid_survey`` is halfway between, rounded down. Unreadable periods give
null dates instead of errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; matched case-sensitively.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_YEAR = r"(?<![0-9])([0-9]{4})(?![0-9])"


def _month_number(piece: Column) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    pos = F.array_position(names, piece)
    return F.when(pos > 0, pos.cast("int"))


def month_numbers(timeframe: str | Column) -> tuple[Column, Column]:
    """First and optional second fieldwork month as integers 1-12."""
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    letters = F.regexp_replace(tf, r"[0-9\s]", "")
    pieces = F.split(letters, "-")
    first = F.get(pieces, 0)
    second = F.get(pieces, 1)
    return _month_number(first), _month_number(second)


def fieldwork_columns(timeframe: str | Column) -> dict[str, Column]:
    """Columns ``month1``, ``month2`` (two-digit text), ``year``, ``end_year`` and ``mid_survey``."""
    tf = F.col(timeframe) if isinstance(timeframe, str) else timeframe
    m1, m2 = month_numbers(tf)
    years = F.regexp_extract_all(tf, F.lit(_YEAR), 1)
    n_years = F.size(years)
    first_year = F.get(years, 0).cast("int")
    last_year = F.element_at(years, -1).cast("int")
    wraps = m2.isNotNull() & (m2 < m1)
    start_year = F.when(
        (n_years == 1) & F.coalesce(wraps, F.lit(False)), first_year - 1
    ).otherwise(first_year)
    start_year = F.when(n_years > 0, start_year)
    end_year = F.when(n_years > 0, last_year)
    start = F.try_make_timestamp(start_year, m1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    end = F.try_make_timestamp(end_year, F.coalesce(m2, m1), F.lit(28), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    mid = F.date_add(start, F.floor(F.datediff(end, start) / 2).cast("int"))
    return {
        "month1": F.lpad(m1.cast("string"), 2, "0"),
        "month2": F.lpad(m2.cast("string"), 2, "0"),
        "year": start_year.cast("int"),
        "end_year": end_year.cast("int"),
        "mid_survey": mid,
    }
