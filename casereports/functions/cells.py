"""Column expressions that turn raw case-report cells into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Spark runs in ANSI mode, so every
conversion is guarded by the text's shape or uses a ``try_`` function: a bad
cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casereports.schema import AGE_BANDS, MISSING_MARKERS


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def null_if_missing_marker(c: Column) -> Column:
    """Null when the cell is exactly one of the missing-value markers."""
    return F.when(~c.isin(MISSING_MARKERS), c)


def normalize_header(c: Column) -> Column:
    """A header cell trimmed of outer white space and lower-cased."""
    return F.lower(strip_outer_space(c))


def parse_report_date(c: Column) -> Column:
    """The calendar date of ``yyyyMMdd``, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text.

    Any other shape, and any impossible date such as ``20230230``, is null.
    The shape check comes first because a bare conversion reads ``202501``
    as the year 202501. Plain dates are cast, which is faster than reading them
    by a pattern.
    """
    dashed = F.concat_ws("-", c.substr(1, 4), c.substr(5, 2), c.substr(7, 2))
    return (
        F.when(c.rlike(r"^[0-9]{8}\z"), dashed.try_cast("date"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))
        .when(
            c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
    )


def flag_serious(c: Column) -> Column:
    """True exactly when the lower-cased, untrimmed text is ``serious``; never null."""
    return F.coalesce(F.lower(c) == F.lit("serious"), F.lit(False))


def parse_age(c: Column) -> Column:
    """The age as a double when the trimmed text is a plain signed decimal, else null."""
    t = strip_outer_space(c)
    decimal = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
    # Most ages have no outer space, and looking for it takes longer than all the rest.
    return F.when(c.rlike(decimal), c.try_cast("double")).when(t.rlike(decimal), t.try_cast("double"))


def age_band(age: Column) -> Column:
    """The age band label, with each band open below and closed above; else null."""
    expr = None
    for label, low, high in AGE_BANDS:
        cond = (age > F.lit(low)) & (age <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def flag_yes(c: Column) -> Column:
    """True when the lower-cased, untrimmed criterion text is ``yes``; never null."""
    return F.coalesce(F.lower(c) == F.lit("yes"), F.lit(False))


def report_version(c: Column) -> Column:
    """The follow-up version as a whole non-negative integer, else null."""
    t = strip_outer_space(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def render_long_date(d: Column) -> Column:
    """A date as English month name, two-digit day and year: ``January 05, 2025``."""
    return F.date_format(d, "MMMM dd, yyyy")
