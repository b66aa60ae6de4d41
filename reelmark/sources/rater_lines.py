"""Parser for the user file: ID, age, gender, occupation and zip code."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lower, size, split, trim, upper, when

from reelmark.functions.text import null_if_empty, parse_integer
from reelmark.sources.lines import (
    field,
    first_rejection_reason,
    last_line_per_id,
    with_fields,
)
from reelmark.thresholds import MAX_AGE, MIN_AGE

PROFILE_FIELDS = ("age", "gender", "occupation", "zip_code")


def parse_raters(lines: DataFrame, separator: str = "\t") -> DataFrame:
    """Parse five-field lines that start with an integer ID, and normalize the values.

    Fields are trimmed. Empty values and invalid ages become null.
    """
    user, age, gender, occupation, zip_code = (
        null_if_empty(trim(field(index))) for index in range(5)
    )
    parsed_age = parse_integer(age)
    tokenized = with_fields(lines, fields=split("line", re.escape(separator)))
    return with_fields(tokenized, user_id=parse_integer(user)).withColumns(
        {
            "age": when(parsed_age.between(MIN_AGE, MAX_AGE), parsed_age).cast("int"),
            "gender": upper(gender),
            "occupation": lower(occupation),
            "zip_code": zip_code,
            "reason": first_rejection_reason(
                ("field_count", size("fields") != 1 + len(PROFILE_FIELDS)),
                ("not_integer", isnull("user_id")),
            ),
        }
    )


def get_latest_raters(parsed: DataFrame) -> DataFrame:
    """Return the last accepted record for each user, matching the ``raters`` table schema."""
    return last_line_per_id(parsed, "user_id", *PROFILE_FIELDS).drop("n_lines")
