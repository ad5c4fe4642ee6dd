"""Expressions for splitting CSV lines and casting their fields. Unparseable values become null."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylake.schema import FLIGHT_COLUMNS, MEASURE_COLUMNS

# Date format of the source files: month/day/year hour:minute:second AM|PM.
_US_DATE_TIME = (
    r"(\d\d?)/(\d\d?)/(?!0+ )(\d{1,4}) (?:0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AP]M"
)

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r'((?:[^,"]++|"[^"]*+"?+)*+),'


def parse_us_date(text: Column) -> Column:
    """The day of text like ``1/5/2018 12:00:00 AM``. The year is literal: 18 is year 0018.

    The text never becomes a timestamp, so the session's time zone cannot shift the day.
    """
    ymd_text = F.regexp_replace(text, rf"(?is)^(?:{_US_DATE_TIME}\z|.*)", "000$3-$1-$2")
    return ymd_text.try_cast("date")


def cast_field(col_name: str) -> Column:
    """Cast a string column to its storage type. Codes are unchanged, but empty ones become null."""
    text = F.col(col_name)
    if col_name == "fl_date":
        return parse_us_date(text)
    if col_name in MEASURE_COLUMNS:
        return text.try_cast("double")
    return F.nullif(text, F.lit(""))


def cast_flight_columns() -> list[Column]:
    """Cast the seven flight columns from strings to their storage types."""
    return [cast_field(name).alias(name) for name in FLIGHT_COLUMNS]


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or all spaces."""
    return text.isNull() | (F.trim(text) == "")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, preserving the quotes."""
    return F.when(
        line.contains('"'),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1),
    ).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing double quotes and unescape any doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_header_names(line: Column) -> Column:
    """Parse a header into unquoted, ASCII-lowercased column names, removing any byte-order mark."""
    normalized = F.translate(
        F.regexp_replace(line, "^\ufeff", ""), ascii_uppercase, ascii_lowercase
    )
    return F.transform(split_fields(normalized), unquote)


def top_folder(path: Column) -> Column:
    """Return the top-level folder of a relative path, or null for a file at the root."""
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))
