"""Parse addresses of the form ``[street number, ]1234 AB, town``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, whitespace and two word characters. Uses lookarounds instead of word boundaries,
# whose handling of accented letters depends on the Java version.
ZIP_CODE_PATTERN = r"(?<!\w)\d{4}\s\w{2}(?!\w)"


def has_zip_code(address: Column) -> Column:
    """Return whether the address contains a zip code, or null for a null address."""
    return address.rlike(ZIP_CODE_PATTERN)


def extract_zip_code(address: Column) -> Column:
    """Return the first zip code verbatim, or an empty string if there is none."""
    return F.regexp_extract(address, ZIP_CODE_PATTERN, 0)


def remove_zip_code(address: Column, separator: str = "") -> Column:
    """Remove zip codes, double quotes and commas (with surrounding whitespace) from an address.

    :param separator: delimiter for the remaining parts. By default they are concatenated, so
        'Kade 8, 1234 AB, Dorp' becomes 'Kade 8Dorp', matching the format of earlier deliveries.
    """
    stripped = F.regexp_replace(address, f'{ZIP_CODE_PATTERN}|"', "")
    if separator:
        return F.array_join(split_address(stripped), separator)
    return F.regexp_replace(stripped, r"\s*,\s*", "")


def split_address(address: Column) -> Column:
    """Split an address on commas into trimmed, non-empty parts."""
    return F.regexp_extract_all(address, F.lit(r"[^,\s](?:[^,]*[^,\s])?"), 0)
