"""Normalize names into join keys and parse numbers from formatted strings.

The whole string must match the expected format, ignoring leading and trailing spaces. Anything
else, such as the placeholders '-' and 'n/a', parses to null without raising an error.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integers and decimals: no exponent, no thousands separators, ASCII digits only.
PLAIN_INTEGER_PATTERN = r"-?[0-9]+"
PLAIN_DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Formatted source values are unsigned, and nine digits always fit in an int.
_UNSIGNED_INTEGER_PATTERN = r"[0-9]{1,9}"
_UNSIGNED_DECIMAL_PATTERN = rf"{_UNSIGNED_INTEGER_PATTERN}(?:\.[0-9]+)?"

# ASCII equivalents of lowercase letters with a stroke, which Unicode does not decompose.
_STROKED_LETTERS = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}
# The Latin, Greek and Cyrillic blocks that contain precomposed accented letters.
_ACCENTED_BLOCKS = (range(0x00C0, 0x0500), range(0x1E00, 0x1F00))


def has_text(text: Column | str) -> Column:
    """Build a filter predicate that excludes null, empty and space-only strings."""
    return F.trim(text) != ""


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def name_key(name: Column | str) -> Column:
    """Normalize a name into a trimmed, lowercase join key, or null if empty."""
    return F.lower(trim_to_null(name))


def loose_name_key(name: Column | str) -> Column:
    """Normalize a name to lowercase words without accents or punctuation, or null if empty."""
    accent_map = _build_accent_map()
    translated = F.translate(
        F.lower(name), "".join(accent_map), "".join(accent_map.values())
    )
    unaccented = F.regexp_replace(translated, r"[\x{0300}-\x{036F}]", "")
    return trim_to_null(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def _build_accent_map() -> dict[str, str]:
    letters = (chr(code_point) for block in _ACCENTED_BLOCKS for code_point in block)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    accent_map = {
        letter: base
        for letter, base in base_letters.items()
        if letter.islower() and base != letter
    }
    return accent_map | _STROKED_LETTERS


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if the whole string matches the regular expression ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _extract_and_cast(text: Column, pattern: str, data_type: str) -> Column:
    extracted = F.regexp_extract(text, rf"\A(?:{pattern})\z", 1)
    return F.nullif(extracted, F.lit("")).cast(data_type)


def plain_number(text: Column) -> Column:
    """Parse a plain, possibly negative decimal such as '-3.25' as a double."""
    return F.when(
        matches_fully(text, f" *{PLAIN_DECIMAL_PATTERN} *"), text.cast("double")
    )


def printed_points(text: Column | str) -> Column:
    """Parse an unsigned score such as '51.9' as a double."""
    return _extract_and_cast(F.trim(text), f"({_UNSIGNED_DECIMAL_PATTERN})", "double")


def printed_count(text: Column | str) -> Column:
    """Parse a count such as '15,434' or '15434' as an int."""
    return _extract_and_cast(
        F.replace(F.trim(text), F.lit(",")), f"({_UNSIGNED_INTEGER_PATTERN})", "int"
    )


def printed_percent(text: Column | str) -> Column:
    """Parse a percentage as a double, so '13%' becomes 13.0."""
    return _extract_and_cast(F.trim(text), f"({_UNSIGNED_DECIMAL_PATTERN})%", "double")


def ratio_first_part(text: Column | str) -> Column:
    """Extract the first number from '52 : 48', '52:48' or the spreadsheet-mangled '52:48:00'."""
    return _extract_and_cast(
        F.trim(text),
        f"({_UNSIGNED_INTEGER_PATTERN}) *: *{_UNSIGNED_INTEGER_PATTERN}(?::00)?",
        "int",
    )


def parse_rank_range(text: Column | str) -> tuple[Column, Column]:
    """Parse the lower and upper bounds of a rank such as '17', '=39', '201-250' or '201–250'."""
    rank = F.trim(text)
    single_rank = _extract_and_cast(rank, f"=?({_UNSIGNED_INTEGER_PATTERN})", "int")
    return (
        F.coalesce(
            single_rank,
            _extract_and_cast(
                rank,
                f"({_UNSIGNED_INTEGER_PATTERN})[-–]{_UNSIGNED_INTEGER_PATTERN}",
                "int",
            ),
        ),
        F.coalesce(
            single_rank,
            _extract_and_cast(
                rank,
                f"{_UNSIGNED_INTEGER_PATTERN}[-–]({_UNSIGNED_INTEGER_PATTERN})",
                "int",
            ),
        ),
    )
