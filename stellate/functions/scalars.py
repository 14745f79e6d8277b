"""Scalar column expressions used by the cleaning and rollup steps.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English month names, January first; their position plus one is the month number.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _replaced(c: Column, old: str, new: str) -> Column:
    return F.replace(c, F.lit(old), F.lit(new))


def lowercase_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case string values in place, letter by letter; nulls stay null and nothing is trimmed.

    ``lower`` alone would turn a dotted capital I into two characters and a sigma at a word's end
    into its final form.  Both are rare, and ``replace`` passes a text without them on as it is, while
    ``translate`` looks up every letter.
    """
    return df.withColumns({c: F.lower(_replaced(_replaced(F.col(c), "\u0130", "i"), "\u03a3", "\u03c3")) for c in columns})


def map_values(c: str | Column, mapping: Mapping[str, object]) -> Column:
    """Whole-value lookup; values not in ``mapping`` (and null) give null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_number(c: str | Column) -> Column:
    """1..12 for a full English month name in any case; anything else is null."""
    return map_values(F.lower(_col(c)), {name: i + 1 for i, name in enumerate(MONTH_NAMES)}).cast("int")


def replace_whole(c: str | Column, old: str, new: str) -> Column:
    """Replace a whole, case-sensitive value; every other value passes through."""
    col = _col(c)
    return F.when(col == F.lit(old), F.lit(new)).otherwise(col)


def fill_null(c: str | Column, value: object) -> Column:
    """Substitute a constant for null."""
    return F.coalesce(_col(c), F.lit(value))


def strict_cast(c: str | Column, to: str, name: str) -> Column:
    """Convert to type ``to``, raising on null or on a value that does not convert.

    Spark's ANSI cast already rejects junk; this also rejects null and does not depend
    on the session's ANSI setting.
    """
    # Each expression stands here once: the JVM interprets generated methods that grow too long.
    col = _col(c)
    problem = F.coalesce(
        F.concat(F.lit(f"cannot convert value in column {name} to {to}: "), col.cast("string")),
        F.lit(f"cannot convert null in column {name} to {to}"),
    )
    return F.coalesce(col.try_cast(to), F.raise_error(problem).cast(to))


def strict_int(c: str | Column, name: str) -> Column:
    """``strict_cast`` to INT: a whole number, never null."""
    return strict_cast(c, "int", name)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strictly convert columns by a name-to-type map; fails the job on null or junk."""
    return df.withColumns({name: strict_cast(name, typ, name) for name, typ in types.items()})


def round_half_even(c: str | Column) -> Column:
    """Nearest whole number as INT, exact halves to the even neighbour (2.5 -> 2)."""
    return F.bround(_col(c), 0).cast("int")


def truncate_to_int(c: str | Column) -> Column:
    """Drop the fraction toward zero (-3.7 -> -3)."""
    return _col(c).cast("int")


def exact_decimal(c: str | Column, scale: int = 6) -> Column:
    """A reading as an exact decimal with ``scale`` places, for order-independent sums."""
    return _col(c).cast(f"decimal({18 + scale},{scale})")


def mean_of_sum(total: str | Column, count: str | Column) -> Column:
    """Mean from an exact decimal sum and a count; null when the count is zero.

    The sum does not depend on the order of summation, and an exact half stays an exact
    half through the division, so a later round-half-even decides ties on the true
    average rather than on a floating-point approximation.
    """
    n = _col(count)
    return F.when(n > 0, _col(total).cast("double") / n.cast("double"))
