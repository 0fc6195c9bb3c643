"""Column-to-column functions: null tokens, dates, casts, flags, bins and repairs.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsekit.config import NULL_TOKENS

ColumnOrName = Column | str

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_SHORT_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
# Two-digit years from 69 on belong to the previous century.
_PIVOT_YEAR = 2069


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


# --- missing values -------------------------------------------------------------------------

def null_tokens_to_null(c: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Text equal (exactly) to a null token becomes null; other text is unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes null, so that comparisons and averages skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def impute_from(c: ColumnOrName, fallback) -> Column:
    """``c`` where known, else ``fallback`` (a column name, a Column or a constant)."""
    fb = fallback if isinstance(fallback, Column) else (
        F.col(fallback) if isinstance(fallback, str) else F.lit(fallback))
    return F.coalesce(_col(c), fb)


# --- dates ----------------------------------------------------------------------------------

def parse_short_date(c: ColumnOrName, strict: bool = True) -> Column:
    """Parse ``d/m/yy`` text (one or two digits for day and month, two for the year).

    Years 69-99 are 1969-1999, 00-68 are 2000-2068. Null stays null. With
    ``strict`` any other text, or an impossible day such as 31/02/19, fails the
    job; otherwise it gives null.
    """
    c = _col(c)
    # The formatter parse is the costly part, so it appears once: the century
    # shift is read from the year digits, and a failed parse falls through to
    # the error inside ``coalesce``.
    two_digit_year = F.substring_index(c, "/", -1).cast("int")
    shift = F.when(two_digit_year >= F.lit(_PIVOT_YEAR % 100), F.lit(-1200)).otherwise(F.lit(0))
    parsed = F.when(c.rlike(_SHORT_DATE_TEXT), F.add_months(F.try_to_date(c, "d/M/yy"), shift))
    if strict:
        bad = F.raise_error(F.concat(F.lit("not a d/m/yy date: '"), c, F.lit("'")))
        return F.when(c.isNotNull(), F.coalesce(parsed, bad.cast("date")))
    return parsed


def days_between(later, earlier) -> Column:
    """Signed calendar days ``later - earlier`` between dates; either side a column or a date.

    For timestamps use ``elapsed_days``, which floors elapsed time instead.
    """
    a, b = _lit(later), _lit(earlier)
    return F.datediff(a, b)


def elapsed_days(later, earlier) -> Column:
    """Whole days of elapsed time from ``earlier`` to ``later``, floored (timestamps)."""
    a, b = _lit(later), _lit(earlier)
    micros = F.timestamp_diff("MICROSECOND", b, a)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


# --- casts ----------------------------------------------------------------------------------

def cast_strict_int(c: ColumnOrName) -> Column:
    """Base-10 integer text (optional sign) to int; any other non-null text fails the job."""
    c = _col(c)
    ok = c.rlike(_INTEGER_TEXT)
    bad = F.raise_error(F.concat(F.lit("not an integer: '"), c, F.lit("'")))
    return F.when(c.isNull(), F.lit(None).cast("int")).when(ok, c.cast("int")).otherwise(bad.cast("int"))


def try_integer(c: ColumnOrName, dtype: str = "bigint") -> Column:
    """Integer text to ``dtype``, null when the text is not an integer."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(dtype))


def try_decimal(c: ColumnOrName) -> Column:
    """Decimal or exponent text to double, null when the text is not such a number."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


# --- flags ----------------------------------------------------------------------------------

def flag_above(c: ColumnOrName, threshold) -> Column:
    """1 if strictly above ``threshold``, else 0 (null and NaN give 0)."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c > F.lit(threshold)), 1).otherwise(0)


def flag_in(c: ColumnOrName, values: Sequence) -> Column:
    """1 if the value equals one of ``values`` exactly, else 0 (null gives 0)."""
    return F.when(_col(c).isin(list(values)), 1).otherwise(0)


def flag_equals(c: ColumnOrName, value) -> Column:
    return F.when(_col(c) == F.lit(value), 1).otherwise(0)


# --- bins -----------------------------------------------------------------------------------

def bin_values(c: ColumnOrName, edges: Sequence) -> Column:
    """Right-closed bins ``(edges[i], edges[i+1]]`` numbered from 0; outside every bin is null."""
    c = _col(c)
    expr = None
    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr.cast("int")


def lookup(c: ColumnOrName, mapping: dict) -> Column:
    """Map values through a small literal dictionary; unknown values give null."""
    c = _col(c)
    if not mapping:
        return F.lit(None).cast("int")
    expr = None
    for k, v in sorted(mapping.items()):
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr


def one_hot(c: ColumnOrName, levels: Sequence, prefix: str) -> dict[str, Column]:
    """One 0/1 column per level except the first, named ``<prefix>_<level>``."""
    c = _col(c)
    return {f"{prefix}_{lv}": F.when(c == F.lit(lv), 1).otherwise(0) for lv in list(levels)[1:]}


# --- text repairs ---------------------------------------------------------------------------

def replace_literal(c: ColumnOrName, old, new) -> Column:
    """Replace whole values equal to ``old`` by ``new``; everything else is unchanged."""
    c = _col(c)
    return F.when(c.eqNullSafe(F.lit(old)), F.lit(new)).otherwise(c)


def replace_regex(c: ColumnOrName, pattern: str, replacement: str) -> Column:
    """Replace every substring matching ``pattern`` (Java regex syntax)."""
    return F.regexp_replace(_col(c), pattern, replacement)


def repair_category(c: ColumnOrName, required_pattern: str, fallback) -> Column:
    """Replace values that do not contain ``required_pattern`` anywhere by ``fallback``."""
    c = _col(c)
    return F.when(c.isNotNull() & ~c.rlike(required_pattern), F.lit(fallback)).otherwise(c)


def repair_numeric_text(c: ColumnOrName) -> Column:
    """Read money text as double, mapping comma-exponent tails such as ``1,5E-05`` to zero.

    A trailing run of digits and commas followed by ``E-`` and digits becomes
    ``0.0``; if the repaired text is not a number the original text is read
    instead. Text that neither reading accepts fails the job.
    """
    c = _col(c)
    repaired = F.regexp_replace(c, r"[0-9,]+E-[0-9]+$", "0.0")
    value = F.coalesce(try_decimal(repaired), try_decimal(c))
    bad = F.raise_error(F.concat(F.lit("not a number: '"), c, F.lit("'")))
    return F.when(c.isNull(), F.lit(None).cast("double")).when(
        value.isNotNull(), value).otherwise(bad.cast("double"))


# --- ordering -------------------------------------------------------------------------------

_DAY_OFFSET = 1 << 16
_LINE_BITS = 45


def ledger_order(date: ColumnOrName, line_no: ColumnOrName) -> Column:
    """Ledger order as a struct: missing dates last, then date, then file position."""
    d = _col(date)
    return F.struct(d.isNull().alias("missing"), d.alias("date"), _col(line_no).alias("line"))


def packed_ledger_order(date: ColumnOrName, line_no: ColumnOrName) -> Column:
    """Ledger order packed into one long, so ``min_by``/``max_by`` keep fixed-width buffers.

    Bit 62 flags a missing date, bits 45-61 hold the day number and bits 0-44
    the file position. Dates outside 1790-2148 or positions of 2^45 and more
    cannot be packed and fail the job rather than mis-order rows.
    """
    d, n = _col(date), _col(line_no).cast("long")
    day = F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long") + F.lit(_DAY_OFFSET)
    fits = (n >= 0) & (n < F.lit(1 << _LINE_BITS)) & (
        d.isNull() | ((day >= 0) & (day < F.lit(1 << 17))))
    packed = F.when(d.isNull(), F.lit(1 << 62) + n).otherwise(F.shiftleft(day, _LINE_BITS) + n)
    bad = F.raise_error(F.lit("ledger position or date out of the packable range"))
    return F.when(fits, packed).otherwise(bad.cast("long"))
