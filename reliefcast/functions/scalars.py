"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks and controls, next line, no-break space,
# Ogham space, the en/em space block, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITE_SPACE = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent. 'NaN', 'Infinity', '1,204' do not match.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A month key: four-digit year, '_' or '-', then a one- or two-digit month.
PERIOD_TEXT = r"^([0-9]{4})[_-]([0-9]{1,2})\z"

MISSING_GROUP = "NAN"


def column(name: str) -> Column:
    """A column by its exact name, which may hold dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner spaces stay."""
    return F.regexp_replace(c, EDGE_WHITE_SPACE, "")


def canonical_group(c: Column) -> Column:
    """Upper-case a group name and strip edge white space; null becomes 'NAN'.

    Spark's ``upper`` applies the full Unicode case mapping. Idempotent.
    """
    return F.coalesce(strip_white_space(F.upper(c)), F.lit(MISSING_GROUP))


def text_to_number(c: Column) -> Column:
    """Read text as a double when, trimmed, it is a decimal number; else 0."""
    t = strip_white_space(c)
    # Most text needs no trimming, which takes far longer than the test whether it is a number.
    return (F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
            .when(t.rlike(DECIMAL_NUMBER), t.try_cast("double")).otherwise(F.lit(0.0)))


def number_or_zero(c: Column) -> Column:
    """Replace null and NaN of a numeric column by 0."""
    d = c.cast("double")
    return F.coalesce(F.nanvl(d, F.lit(0.0)), F.lit(0.0))


def coerce_to_number(c: Column, is_text: bool) -> Column:
    """Coerce a raw column to a double with unreadable or missing values as 0."""
    return text_to_number(c) if is_text else number_or_zero(c)


def readable_number(c: Column, is_text: bool) -> Column:
    """A raw column as a double, null where it is missing, NaN or unreadable."""
    if is_text:
        t = strip_white_space(c)
        return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def period_start(c: Column) -> Column:
    """First day of the month named by a period text.

    Accepts ``YYYY_MM``, ``YYYY-MM`` and a one-digit month. Any other text
    stops the job with an error that names it.
    """
    year = F.regexp_extract(c, PERIOD_TEXT, 1).try_cast("int")
    month = F.regexp_extract(c, PERIOD_TEXT, 2).try_cast("int")
    valid = c.rlike(PERIOD_TEXT) & month.between(1, 12)
    return F.when(
        valid, F.make_date(year, month, F.lit(1))
    ).otherwise(
        F.raise_error(F.concat(F.lit("unreadable period text: "), F.coalesce(c, F.lit("NULL"))))
    ).cast("date")


def period_key(date_col: Column) -> Column:
    """The ``YYYY_MM`` key of a date."""
    return F.date_format(date_col, "yyyy_MM")


def round_half_even(c: Column) -> Column:
    """Round to the nearest integer, exact halves to the even neighbour, as bigint."""
    return F.bround(c.cast("double"), 0).cast("long")


def clip_at_zero(c: Column) -> Column:
    return F.greatest(c.cast("double"), F.lit(0.0))


def kits_for(affected: Column, people_per_kit: int) -> Column:
    """Whole kits needed for a count of affected people."""
    return F.ceil(affected / F.lit(float(people_per_kit))).cast("long")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else 0."""
    return F.when(denominator > 0, numerator / denominator).otherwise(F.lit(0.0))
