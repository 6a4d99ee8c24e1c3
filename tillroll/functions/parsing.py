"""Parse numbers and dates from exported strings without raising, regardless of ANSI mode.

Strings are validated against a regex before casting. This defines the accepted numeric formats and
avoids the exception that Spark throws and catches internally for every failed ``try_cast``.

Every job applies these rules to several columns, so each is a single SQL expression built from the
column name. Chained ``Column`` methods would add hundreds of JVM calls to every plan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
DOUBLE_PATTERN = (
    r"\A\s*+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[dDfF]?"
    r"|(?i:[+-]?inf(?:inity)?|nan))\s*+\z"
)

# The exports use two date formats: yyyy-MM-dd and dd/MM/yyyy. Year zero is invalid.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
DAY_FIRST_DATE_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}\z"


def _is_missing_sql(column: str) -> str:
    return f"(`{column}` IS NULL OR trim(`{column}`) = '')"


def _try_cast_sql(column: str, number_type: DataType) -> str:
    return f"try_cast(`{column}` AS {number_type.simpleString()})"


def _is_number_sql(column: str, number_type: DataType) -> str:
    pattern = (
        INTEGER_PATTERN if isinstance(number_type, IntegralType) else DOUBLE_PATTERN
    )
    matches_pattern = f"`{column}` RLIKE r'{pattern}'"
    if isinstance(number_type, DoubleType):
        return matches_pattern
    return f"({matches_pattern} AND {_try_cast_sql(column, number_type)} IS NOT NULL)"


def is_missing(column: str) -> Column:
    """Return true for strings that are null, empty or contain only spaces."""
    return F.expr(_is_missing_sql(column))


def is_number(column: str, number_type: DataType) -> Column:
    """Return true if the string is a valid number that fits ``number_type``."""
    return F.expr(_is_number_sql(column, number_type))


def is_number_or_missing(column: str, number_type: DataType) -> Column:
    """Return true if the string is a valid number or is missing. The result is never null."""
    # Fast path: most quantities and discounts are a single digit and can skip the regex.
    is_single_digit = (
        f"(octet_length(`{column}`) = 1 AND `{column}` >= '0' AND `{column}` <= '9')"
    )
    return F.expr(
        f"{is_single_digit} OR {_is_missing_sql(column)} OR {_is_number_sql(column, number_type)}"
    )


def to_number(column: str, number_type: DataType) -> Column:
    """Cast a string that passes ``is_number_or_missing`` to ``number_type``."""
    return F.expr(
        f"if({_is_missing_sql(column)}, NULL, {_try_cast_sql(column, number_type)})"
    )


def to_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date, returning null for anything else."""
    quoted_col = f"`{column}`"
    return F.expr(f"""try_cast(CASE
            WHEN {quoted_col} RLIKE r'{ISO_DATE_PATTERN}' THEN {quoted_col}
            WHEN {quoted_col} RLIKE r'{DAY_FIRST_DATE_PATTERN}'
            THEN concat_ws('-', substr({quoted_col}, 7, 4), substr({quoted_col}, 4, 2), substr({quoted_col}, 1, 2))
        END AS DATE)""")


def folded(text: Column | str) -> Column:
    """Trim and lowercase text for comparisons that ignore case and surrounding spaces."""
    return F.lower(F.trim(text))
