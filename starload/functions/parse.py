"""Parsing of loan dates, numbers and ids from feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import _col, strip_outer

# A plain decimal number: optional sign, digits with an optional point.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number, possibly written with a zero fraction ("5001.0").
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_DATE_OR_DATE_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def parse_number(c, stripped: bool = False) -> Column:
    """Stripped text read as a double; words, decimal commas and units give null."""
    s = _col(c) if stripped else strip_outer(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_measure(c, scale: int = 2, stripped: bool = False) -> Column:
    """Stripped text read exactly as a decimal and rounded half away from zero."""
    s = _col(c) if stripped else strip_outer(c)
    exact = F.when(s.rlike(_DECIMAL), s.try_cast("decimal(38,10)"))
    return F.round(exact, scale)


def parse_id(c, stripped: bool = False) -> Column:
    """Stripped text as a signed 64-bit whole number, or null."""
    s = _col(c) if stripped else strip_outer(c)
    whole = F.substring_index(s, ".", 1)
    return F.when(s.rlike(_WHOLE), whole.try_cast("bigint"))


def parse_date(c, stripped: bool = False) -> Column:
    """Loan date from 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' (time dropped).

    Any other shape, or an impossible calendar date or time of day, gives
    null.  The date is the one written: no time-zone conversion takes place.
    """
    s = _col(c) if stripped else strip_outer(c)
    time_ok = (F.length(s) == 10) | (
        (F.substring(s, 12, 2).cast("int") < 24) & (F.substring(s, 15, 2).cast("int") < 60)
        & (F.substring(s, 18, 2).cast("int") < 60))
    return F.when(s.rlike(_DATE_OR_DATE_TIME) & time_ok, F.substring(s, 1, 10).try_cast("date"))

