"""Parsers that convert strings in the portal's export formats to typed values.

Every parser ignores surrounding spaces and returns null for invalid input. A regex guards each cast because
Spark's casts are more permissive: they accept ``1d`` and ``0x1p3`` as doubles, and a bare year as a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, trim, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType

from termlens.functions.numeric import finite_or_null

_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
_DECIMAL_POINT_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_DECIMAL_POINT_OR_COMMA_PATTERN = _DECIMAL_POINT_PATTERN.replace(r"\.", "[.,]")
_DAY_MONTH_YEAR_PATTERN = r"\A *([0-9]{1,2})\.([0-9]{1,2})\.(?!0000)([0-9]{4}) *\z"


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse ASCII digits with an optional sign as an integer within the range of ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return when(
        text.rlike(_DECIMAL_POINT_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number like `parse_number`, also accepting a decimal comma and ``NaN``."""
    number = replace(text, lit(","), lit(".")).try_cast("double")
    is_nan = lower(trim(text)) == "nan"
    return when(
        text.rlike(_DECIMAL_POINT_OR_COMMA_PATTERN), finite_or_null(number)
    ).when(is_nan, float("nan"))


def parse_date(text: Column) -> Column:
    """Parse a valid day.month.year date with a four-digit year and optional zero padding."""
    iso_date = regexp_replace(text, _DAY_MONTH_YEAR_PATTERN, "$3-$2-$1")
    return when(text.rlike(_DAY_MONTH_YEAR_PATTERN), iso_date.try_cast("date"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an exported string using the parser for ``data_type``."""
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_decimal_comma(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    raise TypeError(f"text cannot be converted to {data_type.simpleString()}")
