"""Column expressions for parsing and quoting CSV lines with an unknown number of fields.

Spark's CSV source requires one schema per job and silently repairs malformed quoting. Sheets vary
in column count and malformed lines in extracts must be reported, so both are handled as raw text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",]*+'
_RECORD_PATTERN = r'((?:[^"\r\n]++|"[^"]*+")*+)\r?\n'


def quote_field(text: Column) -> Column:
    """Quote and escape a field if it contains a comma, a quote or a line break."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_records(content: Column) -> Column:
    """Split file content into records without line terminators, preserving quoted line breaks."""
    terminated = F.when(content.endswith("\n"), content).otherwise(
        F.concat(content, F.lit("\n"))
    )
    return F.regexp_extract_all(terminated, F.lit(_RECORD_PATTERN), 1)


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), raw_fields).otherwise(F.split(line, ","))


def split_fields(line: Column) -> Column:
    """Split a well-formed line into unquoted field values."""
    return F.transform(split_raw_fields(line), unquote_field)


def extract_leading_field(line: Column, position: int) -> Column:
    """Extract the unquoted field at a zero-based position without splitting the whole line."""
    return unquote_field(
        F.regexp_extract(
            line, rf"^(?:(?:{_FIELD_PATTERN}),){{{position}}}({_FIELD_PATTERN})", 1
        )
    )


def drop_leading_fields(line: Column, count: int) -> Column:
    """Remove the first ``count`` fields and their trailing commas from a line."""
    prefix_pattern = rf"(?:(?:{_FIELD_PATTERN}),){{{count}}}"
    return F.regexp_extract(line, rf"(?s)^{prefix_pattern}(.*+)", 1)


def is_well_formed(line: Column) -> Column:
    """Return false if a line has an unclosed quote or quotes that do not enclose a whole field."""
    return ~line.contains('"') | line.rlike(
        rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )
