"""Strict conversion of CSV fields to typed values.

Text is validated before casting, because a failing ``try_cast`` incurs an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from recoup.functions.numeric import finite_or_null

# Tokens that represent a missing value in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
INTEGER_BITS = {"int": 32, "bigint": 64}

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_TOKENS), text)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Allows a sign, an exponent and surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_bigint(text: Column) -> Column:
    """Parse an integral value such as ``7``, ``7.0`` or ``7e2``. Return null if invalid or out of bigint range."""
    magnitude = F.abs(text.try_cast("double"))
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = when(magnitude == 0, 0).when(
        magnitude.between(1, 1e19),
        when(as_decimal % 1 == 0, as_decimal.try_cast("bigint")),
    )
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN), as_bigint
    )


def narrowed(value: Column, data_type: str) -> Column:
    """Cast a bigint to one of the ``INTEGER_BITS`` types, returning null on overflow."""
    limit = 2 ** (INTEGER_BITS[data_type] - 1)
    return when(value.between(-limit, limit - 1), value.try_cast(data_type))
