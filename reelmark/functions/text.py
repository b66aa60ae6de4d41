"""Column expressions for parsing numbers from strings and formatting report text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    regexp_replace,
    repeat,
    substr,
    substring_index,
    to_json,
    translate,
    trim,
    when,
)

# A cast alone is too lenient: it also accepts surrounding whitespace and, for decimals, "NaN" or "1e3".
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_integer_part(text: Column) -> Column:
    """Parse the digits before the decimal point as a 64-bit integer; return null on failure."""
    return substring_index(text, ".", 1).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a 64-bit integer with an optional fractional part as a double; return null for anything else."""
    return when(
        text.rlike(_DECIMAL_PATTERN) & parse_integer_part(text).isNotNull(),
        text.try_cast("double"),
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_not_blank(text: Column) -> Column:
    """Return whether the string contains a non-space character; false for null."""
    return coalesce(trim(text) != "", lit(False))


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters."""
    return regexp_replace(text, r"[^\x00-\x7F]", "")


def pad_left(value: Column, width: int, fill_char: str = " ") -> Column:
    """Left-pad the value to ``width``. Unlike ``lpad``, this never truncates a longer value."""
    text = value.cast("string")
    return concat(repeat(lit(fill_char), width - length(text)), text)


def pad_right(value: Column, width: int) -> Column:
    """Right-pad the value to ``width`` code points. Unlike ``rpad``, this never truncates."""
    text = value.cast("string")
    return concat(text, repeat(lit(" "), width - length(text)))


def plain_digits(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with no exponent if it fits ``decimal(38, 19)``."""
    fixed_point = number.try_cast("decimal(38, 19)")
    digits = regexp_replace(fixed_point.cast("string"), r"(\.[0-9]+?)0*\z", "$1")
    return when(digits.cast("double") == number, digits).otherwise(
        number.cast("string")
    )


def json_string(text: Column) -> Column:
    """Encode the text as a JSON string, including the double quotes."""
    json_array = to_json(array(text))
    return substr(json_array, lit(2), length(json_array) - 2)


def join_fields(separator: str, *fields: Column | str) -> Column:
    """Concatenate fields into an unquoted delimited line, writing nulls as empty fields."""
    columns = [col(field) if isinstance(field, str) else field for field in fields]
    return concat_ws(separator, *(coalesce(c.cast("string"), lit("")) for c in columns))


def sanitize_field(text: Column, separator: str) -> Column:
    """Replace separators and line breaks with spaces so that the field is safe to write unquoted."""
    return translate(text, f"{separator}\r\n", "   ")
