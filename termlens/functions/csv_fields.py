"""Validation and parsing of individual CSV lines.

Fields are delimited by commas outside double quotes; a backslash is not an escape character. A fully quoted field
has its enclosing quotes stripped and its doubled quotes unescaped. Any other field is kept verbatim, including its
quotes. Spark's CSV parser accepts unclosed quotes and ends a record at U+FFFF, and its file reader skips blank
lines, so this module uses its own grammar for both validation and splitting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
_QUOTED_FIELD_PATTERN = r'\A(?:"[^"]*+")++\z'


def get_line_error(line: Column, field_count: int) -> Column:
    """Return the validation error for ``line``, or null if it is a valid record with ``field_count`` fields."""
    return (
        when(~is_valid_utf8(line), "not UTF-8")
        .when(
            line.rlike(
                rf"\A(?! *\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{field_count - 1}}}+\z"
            ),
            None,
        )
        .when(trim(line) == "", "blank line")
        .when(
            line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
            "wrong field count",
        )
        .otherwise("unclosed quote")
    )


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a well-formed line into a struct of strings, taking field names from ``schema`` by position.

    An empty field is null unless it is quoted.
    """

    def parse_field(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.rlike(_QUOTED_FIELD_PATTERN), unquoted
        ).when(field != "", field)

    def to_struct(values: Column) -> Column:
        return struct(
            *[get(values, index).alias(name) for index, name in enumerate(schema.names)]
        )

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return transform(array(transform(fields, parse_field)), to_struct)[0]
