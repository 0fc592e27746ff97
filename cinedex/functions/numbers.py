"""Rating text to numbers.

Ratings land as text: ``6.1`` on the streaming service, ``3,9`` (decimal comma) on the
review site, with ``--``, ``N/A`` and empty strings meaning missing.  Values are read as
32-bit floats and only then widened, so rounding matches single-precision input
(6.1 halves to 3.0, 7.3 halves to 3.7).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_FLOAT_MAX = 3.4028234663852886e38


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def decimal_text(c: Column | str, decimal_comma: bool = True) -> Column:
    """Trimmed text with a decimal comma turned into a point: the input of ``parse_cleaned``."""
    t = strip_spaces(c)
    return F.translate(t, ",", ".") if decimal_comma else t


def parse_cleaned(t: Column | str) -> Column:
    """A 32-bit float from text already passed through ``decimal_text``; null unless it
    is a plain decimal number or when it overflows."""
    t = _col(t)
    value = F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("float"))
    return F.when(F.abs(value) <= F.lit(_FLOAT_MAX), value).cast("float")


def parse_decimal(c: Column | str, decimal_comma: bool = True) -> Column:
    """Text to the nearest 32-bit float; null unless it is a plain decimal number.

    Plain means an optional sign, digits, and optionally a point followed by digits,
    after trimming white space (and turning a comma into a point when
    ``decimal_comma``).  Overflow to infinity gives null.
    """
    return parse_cleaned(decimal_text(c, decimal_comma))


def sentinel_to_null(c: Column | str, sentinels: Iterable[str] = ("--",)) -> Column:
    """Null where the text equals one of ``sentinels`` exactly; otherwise unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(sentinels)) | c.isNull(), c)


def rescale_rating(score: Column | str, divisor: float = 2.0, scale: int = 1) -> Column:
    """A 32-bit score widened to double, divided and rounded half up (0-10 to 0-5)."""
    return F.round(_col(score).cast("double") / F.lit(divisor), scale)


def blend_ratings(a: Column | str, b: Column | str, scale: int = 1) -> Column:
    """Row mean of two 32-bit ratings: float sum, widened, halved, rounded half up."""
    total = (_col(a).cast("float") + _col(b).cast("float")).cast("float")
    return F.round(total.cast("double") / F.lit(2.0), scale)
