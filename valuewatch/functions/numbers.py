"""Numeric parsing and validation. Anything that is not a finite number becomes null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Fast path for the common case: much cheaper to match, and the value cannot overflow.
PLAIN_NUMBER_PATTERN = r"^[0-9]{1,15}+\.?+[0-9]{0,20}+\z"


def is_finite(value: Column) -> Column:
    """Check whether `value` is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null for invalid input.

    A plain cast is too permissive for registry data: it parses the floor label `2F` as 2.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), number).when(
        text.rlike(NUMBER_PATTERN), finite(number)
    )
