"""Reusable column expressions for validation and standardisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def passes(condition: Column) -> Column:
    """Three-valued logic made explicit: a condition holds only when it is TRUE (NULL fails)."""
    return F.coalesce(condition, F.lit(False))


def non_empty(c: ColumnOrName) -> Column:
    """Non-null and at least one character long."""
    c = _col(c)
    return c.isNotNull() & (F.length(c) > 0)


def is_blank(c: ColumnOrName) -> Column:
    """Null or the empty string."""
    return ~passes(non_empty(c))


def good_id(c: ColumnOrName, min_length: int = 5) -> Column:
    """A usable identifier: non-null and at least ``min_length`` characters."""
    c = _col(c)
    return passes(c.isNotNull() & (F.length(c) >= min_length))


ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Text read as a date only when it is exactly ``fmt`` and names a real day; else NULL.

    For the ISO form the shape is checked with a pattern and the value read with a date cast, which
    rejects impossible days and is several times cheaper per row than a formatter-based parse.
    """
    c = _col(c)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(ISO_DAY), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def recode(c: ColumnOrName, mapping: Mapping[str, Iterable[str]], *, default: Column | None = None,
           upper: bool = True) -> Column:
    """Map spellings to a standard value through a literal map lookup.

    ``mapping`` is ``{standard: [spelling, ...]}``; the input is compared upper-cased (untrimmed) when
    ``upper`` is set. Unmatched values (NULL included) become ``default``, or stay unchanged if no
    default is given.
    """
    c = _col(c)
    pairs: list[Column] = []
    for standard, spellings in mapping.items():
        for spelling in spellings:
            pairs += [F.lit(spelling), F.lit(standard)]
    lookup = F.try_element_at(F.create_map(*pairs), F.upper(c) if upper else c)
    return F.coalesce(lookup, c if default is None else default)


def code_list(codes: Sequence[tuple[str, Column]], sep: str = ";") -> Column:
    """Ordered codes whose condition holds, each followed by ``sep``; '' when none holds."""
    return F.concat_ws("", *[F.when(passes(cond), F.lit(code + sep)) for code, cond in codes])


def code_list_array(codes: Sequence[tuple[str, Column]]) -> Column:
    """Ordered array of the codes whose condition holds (empty array when none)."""
    return F.array_compact(F.array(*[F.when(passes(cond), F.lit(code)) for code, cond in codes]))


def weighted_presence(weights: Sequence[tuple[Column, int]], scale: int) -> Column:
    """Sum of integer weights of the conditions that hold, divided once by ``scale``.

    Adding integer weights and dividing once gives the exact nearest double (three weights of
    0.1 sum to exactly 0.3 rather than 0.30000000000000004), so thresholds compare as intended.
    """
    total = F.lit(0)
    for cond, weight in weights:
        total = total + F.when(passes(cond), F.lit(weight)).otherwise(F.lit(0))
    return total / F.lit(float(scale))
