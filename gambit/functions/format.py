"""Number formats of the jobs' text output."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_decimal(x: Column | str, places: int = 2, suffix: str = "") -> Column:
    """Write a double with at most ``places`` decimals, no trailing zeros or point.

    Rounds the double's exact binary value, exact ties to even (0.625 -> '0.62',
    1/40 -> '0.03', 1.0 -> '1'); this is the '#.##' decimal pattern, which neither
    ``round`` nor ``bround`` reproduces. No digit grouping.
    """
    pattern = "#." + "#" * places
    out = F.call_function("format_number", _col(x), F.lit(pattern))
    return F.concat(out, F.lit(suffix)) if suffix else out


def format_percent(x: Column | str, places: int = 4) -> Column:
    """``format_decimal`` with a '%' suffix, for shares already multiplied by 100."""
    return format_decimal(x, places, "%")


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """floor(x * 10^places + 0.5) / 10^places as a double (5/8 -> 0.63, 2/7 -> 0.29)."""
    scale = float(10 ** places)
    return F.floor(_col(x) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def pack_fields(cols: list[Column | str], sep: str) -> Column:
    """Join values into one text field with ``sep`` (tab or space separated output); NULL gives an empty field."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def unpack_fields(text: Column | str, sep: str, types: list[str]) -> list[Column]:
    """Inverse of ``pack_fields``: split and parse each field; unparsable fields are NULL."""
    parts = F.split(_col(text), re.escape(sep), -1)
    return [F.try_element_at(parts, F.lit(i + 1)).try_cast(t) for i, t in enumerate(types)]
