"""Column expressions for parsing the offices' CSV exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

# Matches lines with only spaces and control characters, which Spark's CSV reader skips.
BLANK_LINE_PATTERN = r"^[\x00-\x20]*\z"

# Accepted numeric formats by column type.
_NUMBER_PATTERNS = {
    LongType(): r"^ *-?[0-9]+ *\z",
    DoubleType(): r"^ *-?[0-9]+(\.[0-9]*)? *\z",
}


def normalize_header(line: Column) -> Column:
    """Lowercase a header line and strip any leading byte order mark."""
    return F.lower(F.regexp_replace(line, "^\N{BYTE ORDER MARK}", ""))


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of column names."""
    return split_fields(normalize_header(line))


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line has an unclosed quote, which can indicate truncation."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Only a leading quote starts a quoted field."""
    field_pattern = F.lit(r',("(?:[^"]++|"")*+"?|[^,]*+)')
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), field_pattern)
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    """Unquote a field if quoted, dropping text after the closing quote. Return null if empty."""
    content = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    value = F.replace(content, F.lit('""'), F.lit('"'))
    is_empty = field.isin("", '"', '""')
    return F.when(is_empty, None).when(field.startswith('"'), value).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into values with strict quoting: even mid-field quotes escape commas."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:[^,"]++|"[^"]*+"?)*+)')
    )
    return F.transform(
        F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ",")),
        _unquote_field,
    )


def _unquote_field(field: Column) -> Column:
    value = F.replace(F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"'))
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), value)
        .otherwise(field)
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is 0 or out of range."""
    return F.get(fields, position.cast("int") - 1)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to a long or double ``data_type``, returning null for invalid number formats.

    Other types pass through unchanged. A cast alone would accept 'NaN', '1e5' and '+7'.
    """
    if data_type not in _NUMBER_PATTERNS:
        return text
    return F.when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))
