"""Strict validation of numeric strings, and word counts for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, substring_index

# Spark's casts also accept ' 7', '+7', '1e3' and 'NaN', which indicate corruption in these files.
_PLAIN_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_PLAIN_INTEGER = r"\A-?[0-9]++\z"
_WHOLE_DECIMAL = r"\A-?[0-9]++(?:\.0++)?\z"

_WORD = r"[^ \t\r\n]+"


def is_plain_decimal(text: Column) -> Column:
    """Check for ASCII digits with an optional minus sign and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL)


def is_plain_bigint(text: Column) -> Column:
    """Check for a plain decimal that has no decimal point and fits in 64 bits."""
    return text.rlike(_PLAIN_INTEGER) & text.try_cast("bigint").isNotNull()


def is_castable(text: Column, type_name: str) -> Column:
    """Check for a plain decimal that fits ``type_name``: ``double``, ``int`` or ``bigint``.

    Integer types require a whole number, however it is formatted: '3', '03' and '3.0' all pass.
    """
    if type_name == "double":
        return is_plain_decimal(text) & (F.abs(text.try_cast("double")) < float("inf"))
    integer_part = substring_index(text, ".", 1)
    return text.rlike(_WHOLE_DECIMAL) & integer_part.try_cast(type_name).isNotNull()


def word_count(text: Column) -> Column:
    """Count words delimited by spaces, tabs, carriage returns or line feeds."""
    return regexp_count(text, lit(_WORD))
