"""Finiteness checks, parsing and formatting for doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.functions.columns import ColumnOrName, as_column

NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def zero_if_tiny(value: ColumnOrName, tolerance: float = 1e-9) -> Column:
    """Round values within ``tolerance`` of zero to exactly zero to remove floating-point noise."""
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(as_column(value))


def read_number(text: ColumnOrName) -> Column:
    """Parse plain or scientific notation. Other input yields null, even if a cast accepts it."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast("double"))


def plain_decimal(column: str) -> Column:
    """Format the named double column as the shortest round-trip string without an exponent.

    The result has a digit on both sides of the decimal point, as in ``12.0`` and ``-0.000742``, and
    is null for non-finite values. A cast would format the latter as ``-7.42E-4``, changing the IRI
    of every sensor near longitude 0.
    """
    abs_sql = f"abs({column})"
    return F.expr(f"""CASE
            WHEN {abs_sql} >= 1e-3 AND {abs_sql} < 1e7 OR {abs_sql} = 0 THEN string({column} + 0D)
            WHEN {abs_sql} < double('inf') THEN IF({column} < 0, '-', '') || {_plain_decimal_sql(abs_sql)}
        END""")


def _plain_decimal_sql(abs_sql: str) -> str:
    """Build SQL for the plain notation of a positive double that casts to scientific notation.

    A small number of up to 15 digits only needs its decimal point shifted. The lambda keeps this
    path out of the generated code, which would otherwise be too large for the JVM to compile.
    """
    zeros = "repeat('0', int(substring_index(text, '-', -1)) - 1)"
    digits = "trim(TRAILING '0' FROM replace(substring_index(text, 'E', 1), '.'))"
    is_short = "instr(text, 'E-') BETWEEN 1 AND 17"
    return f"""transform(
        array(string({abs_sql})), text -> IF({is_short}, '0.' || {zeros} || {digits}, {_rounded_decimal_sql(abs_sql)})
    )[0]"""


def _rounded_decimal_sql(abs_sql: str) -> str:
    """Like :func:`_plain_decimal_sql`, but try 15, 16 and 17 digits; the JVM may print too many."""
    mantissa = "bigint(replace(left(scientific, 18), '.'))"
    exponent = "(int(substring(scientific, 20)) - 16)"
    candidates = f"""array(
        ({mantissa} + 50) div 100 * 100, ({mantissa} + 5) div 10 * 10, ({mantissa} + 9) div 10 * 10, {mantissa}
    )"""
    exact_matches = f"filter({candidates}, digits -> double(digits || 'e' || {exponent}) = {abs_sql})"
    padded = f"repeat('0', 1 - length(digits) - {exponent}) || digits || repeat('0', {exponent} + 1)"
    point_pos = f"greatest(length(digits) + {exponent}, 1) + 1"
    text = (
        f"regexp_replace(overlay({padded}, '.', {point_pos}, 0), '(?<=[0-9])0+$', '')"
    )
    return f"""transform(
        array(printf('%.16e', {abs_sql})), scientific -> transform({exact_matches}, digits -> {text})[0]
    )[0]"""
