"""Encode and parse categorical values, dates and measurements. Invalid values become null."""

from caseload.functions.sql_text import literal

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-[0-3][0-9]\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def encode_yes_no(column: str) -> str:
    """Encode 'Yes' as 1 and 'No' as 0, using exact matches."""
    return f"CASE {column} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"


def encode_sex(column: str) -> str:
    """Encode 'Male' as 1 and 'Female' as 0, using exact matches."""
    return f"CASE {column} WHEN 'Male' THEN 1 WHEN 'Female' THEN 0 END"


def parse_iso_date(column: str) -> str:
    """Parse a strict yyyy-mm-dd date, returning null if it is invalid.

    A plain cast would also accept '2020-7-4' and parse '2020' as 2020-01-01.
    """
    return f"IF({column} RLIKE {literal(_ISO_DATE_PATTERN)}, try_cast({column} AS DATE), NULL)"


def month_number(column: str) -> str:
    """Extract the month (1 to 12) from a valid ISO date."""
    return f"month({parse_iso_date(column)})"


def year_month(column: str) -> str:
    """Extract 'yyyy-mm' from a valid ISO date."""
    return f"IF({parse_iso_date(column)} IS NULL, NULL, left({column}, 7))"


def week_start(column: str) -> str:
    """Truncate a valid ISO date to the Monday on or before it."""
    return f"trunc({parse_iso_date(column)}, 'WEEK')"


def is_decimal_number(column: str) -> str:
    """Build a predicate for numeric strings such as '-2.5e3', ignoring surrounding spaces.

    Spaces, signs, decimal points and digits all sort before ':', so words skip the regex match.
    """
    return f"({column} < ':' AND {column} RLIKE {literal(_DECIMAL_PATTERN)})"


def nan_as_null(column: str) -> str:
    """Replace NaN with null, since Spark includes NaN in averages and sorts it above any number."""
    return f"nanvl({column}, NULL)"


def fahrenheit_to_celsius(fahrenheit: str) -> str:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return f"(({fahrenheit} - 32) * 5 / 9)"
