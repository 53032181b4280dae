"""Column expressions for normalizing names and ids."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def stripped(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` leaves tabs and no-break spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, as the hosting service does when matching names."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def numeric_id(text: Column) -> Column:
    """Cast an event id to bigint, returning null on invalid input or overflow."""
    return text.try_cast("bigint")
