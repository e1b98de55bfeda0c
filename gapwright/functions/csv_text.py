"""Strict parsing of CSV text stored in a column.

Spark's ``from_csv`` silently repairs stray quotes, which would hide malformed input files. Here a
line break always ends a record, and a quote may only enclose a whole field or be doubled inside one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwright.functions.text import matches_fully

# Matches a comma and the next field. Possessive quantifiers keep matching linear in record length.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def records(content: Column | str) -> Column:
    """Split content into non-empty records, stripping a leading BOM; null yields an empty array."""
    has_bom = F.startswith(content, F.lit("\N{BYTE ORDER MARK}"))
    text = F.substr(content, F.when(has_bom, 2).otherwise(1))
    # Splitting on a single literal character is much faster than splitting on a regex.
    lines = F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n")
    return F.coalesce(F.array_remove(lines, ""), F.array())


def record_end(content: Column | str) -> Column:
    """Return a file's first line ending as 'CRLF', 'CR' or 'LF', or null if it has none."""
    line_ending = F.regexp_extract(content, r"\r\n?|\n", 0)
    return (
        F.when(line_ending == "\r\n", "CRLF")
        .when(line_ending == "\r", "CR")
        .when(line_ending == "\n", "LF")
    )


def is_malformed(record: Column) -> Column:
    """Return true if a record has a quote that neither encloses a field nor is escaped inside one."""
    return record.contains('"') & ~matches_fully(
        F.concat(F.lit(","), record), f"(?:{_FIELD_PATTERN})++"
    )


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it ``is_malformed``."""
    # Records never contain line breaks, so a newline is a safe temporary field delimiter.
    delimited = F.substr(
        F.regexp_replace(F.concat(F.lit(","), record), _FIELD_PATTERN, "\n$1$2"),
        F.lit(2),
    )
    unquoted = F.split(F.replace(delimited, F.lit('""'), F.lit('"')), "\n")
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        ~is_malformed(record), unquoted
    )
