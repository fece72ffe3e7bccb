"""SQL expressions over `line_text` for parsing the CSV lines of case and county files.

Each record is one line. Fields may be double-quoted, with embedded quotes escaped by doubling.
Values are not trimmed or case-folded.
"""

from collections.abc import Iterable

from caseload.functions.sql_text import literal
from caseload.schema import to_ddl

# Strings that the source systems use to represent null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long notes.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_NULL_TOKEN_PATTERN = "|".join(filter(None, NULL_TOKENS))
_CODE_PATTERN = rf"[0-9]{{1,18}}(?:\.0)?|{_NULL_TOKEN_PATTERN}|"
# Other quoted fields are captured and restored, so null tokens inside them are not matched.
_NULL_FIELD_PATTERN = rf'(?<![^,])(?:(?:{_NULL_TOKEN_PATTERN}|"(?:{_NULL_TOKEN_PATTERN})")(?![^,])|({_QUOTED_PATTERN}))'

ANY_FIELD_PATTERN = rf'(?>[^",][^,]*+|{_QUOTED_PATTERN}|)'
CODE_FIELD_PATTERN = f'(?:{_CODE_PATTERN}|"(?:{_CODE_PATTERN})")'


def matches_fields(patterns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when the line matches exactly these field patterns."""
    return "line_text RLIKE " + literal(rf"^{','.join(patterns)}\z")


def split_fields(names: Iterable[str]) -> str:
    """Build SQL to parse a well-formed line into a struct of strings; null tokens become null."""
    normalised_line = f"regexp_replace(line_text, {literal(_NULL_FIELD_PATTERN)}, '$1')"
    schema = literal(to_ddl(dict.fromkeys(names, "string")))
    return f"""from_csv({normalised_line}, {schema}, map('escape', '"'))"""


def parse_code(field: str) -> str:
    """Build SQL to parse a `CODE_FIELD_PATTERN` value such as 6037, 06037 or 6037.0 as a bigint."""
    return f"bigint(substring_index({field}, '.', 1))"
