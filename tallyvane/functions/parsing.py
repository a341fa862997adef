"""Strict parsers for payload fields. Unparseable values become null.

Spark's built-in casts are too lenient for ingestion: they accept "NaN", "1e3", " 7" and "2017-1".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyvane.functions.numeric import is_finite

_NUMBER_PATTERN = r"^(-?[0-9]+)(?:\.[0-9]+)?\z"
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, int, bigint, double or date.

    Numbers consist of an optional minus sign, digits and an optional fractional part, and must fit
    the target type. Integer types truncate toward zero. Dates must be valid YYYY-MM-DD dates.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(data_type)
    if data_type == "double":
        number = F.regexp_extract(text, _NUMBER_PATTERN, 0).try_cast(data_type)
        return F.when(is_finite(number), number)
    if data_type == "date":
        return F.regexp_extract(text, _DATE_PATTERN, 0).try_cast(data_type)
    raise ValueError(f"cannot read a payload field as {data_type}")


def is_unparseable(text: Column, value: Column) -> Column:
    """Return true if ``text`` is non-empty but :func:`parse_as` returned null for it."""
    return value.isNull() & (text != "")
