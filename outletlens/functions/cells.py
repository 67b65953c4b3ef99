"""Cell-level expressions.

Sheet cells arrive as text exactly as typed: padded with spaces, tabs, no-break spaces or
ideographic spaces, with numbers written as ``12``, `` 3.5 ``, ``3.0`` and junk such as ``n/a``,
``#REF!``, ``NaN`` or ``12d``. Everything here is a native Spark expression so that it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (all lie at or below U+3000): ASCII blanks and
# separators, NEL, no-break space, the U+2000 block spaces, line/paragraph separators, narrow
# no-break space, medium mathematical space and the ideographic space. Spark's own trim() only
# strips ASCII spaces, so trimming uses this set with btrim().
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A plain decimal: optional sign, digits, optional fraction. Thousands separators, percent
# signs, exponents, NaN and trailing letters are not numbers.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim every kind of white space from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def code_key(c: Column | str) -> Column:
    """Normalised outlet code: trimmed and upper-cased."""
    return F.upper(clean(c))


def normalize_key(c: Column | str, case: str | None = "upper") -> Column:
    """A key as text, trimmed, then upper- or lower-cased (``case=None`` keeps the case)."""
    t = clean(_col(c).cast("string"))
    if case == "upper":
        return F.upper(t)
    if case == "lower":
        return F.lower(t)
    return t


def is_blank(c: Column | str) -> Column:
    """True for NULL or a cell that is empty after trimming."""
    return F.coalesce(clean(c) == F.lit(""), F.lit(True))


def blank_to_null(c: Column | str) -> Column:
    """The trimmed cell, or NULL when it is blank."""
    t = clean(c)
    return F.when(t != F.lit(""), t)


def num(c: Column | str) -> Column:
    """Lenient number: the trimmed cell as DOUBLE when it is a plain decimal, else NULL."""
    t = clean(_col(c).cast("string"))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


# Sums run in exact decimal arithmetic: adding binary doubles depends on the order of addition,
# which depends on partitioning, and a truncated total could then flip by one.
EXACT = "decimal(38,10)"


def exact_sum(x: Column | str) -> Column:
    """Order-independent sum of a numeric column (NULL ignored, 0 when none), as DOUBLE.

    Parsed cells are short decimals, so casting the DOUBLE back to DECIMAL recovers them exactly.
    """
    return F.coalesce(F.sum(_col(x).cast(EXACT)), F.lit(0).cast(EXACT)).cast("double")


def num_or_zero(c: Column | str) -> Column:
    return F.coalesce(num(c), F.lit(0.0))


def truncate(x: Column) -> Column:
    """Truncate a DOUBLE toward zero, as BIGINT."""
    return x.try_cast("bigint")


def round_half_even_1(x: Column) -> Column:
    """Round to one decimal, ties to even, the way numpy rounds: rint(x * 10) / 10."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def percent_text(x: Column) -> Column:
    """``85.3%`` from 85.3; NULL stays NULL (format_string alone would print ``n%``)."""
    return F.when(x.isNotNull(), F.format_string("%.1f%%", round_half_even_1(x)))


def ratio_percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half-even to one decimal; NULL unless d is positive."""
    return F.when(
        denominator > F.lit(0),
        round_half_even_1(F.lit(100.0) * numerator / denominator),
    )


def normalize_percent(c: Column | str) -> Column:
    """Percent text for a cell holding either a ratio or a percent.

    NULL gives ``--``; text containing ``%`` is trimmed and kept; a plain number n gives 100n with
    one decimal; anything else is returned unchanged.
    """
    raw = _col(c)
    n = num(raw)
    return (
        F.when(raw.isNull(), F.lit("--"))
        .when(raw.contains("%"), clean(raw))
        .when(n.isNotNull(), percent_text(n * F.lit(100.0)))
        .otherwise(raw)
    )


def parse_string_list(c: Column | str) -> Column:
    """JSON array text to ARRAY<STRING>; NULL, blank or unparsable text gives an empty array."""
    raw = _col(c)
    parsed = F.from_json(raw, "array<string>")
    return F.when(is_blank(raw), F.array().cast("array<string>")).otherwise(
        F.coalesce(parsed, F.array().cast("array<string>"))
    )
