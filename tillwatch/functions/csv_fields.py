"""Parsing and formatting for the strict CSV dialect of landed files.

Spark's CSV reader repairs stray quotes and maps fields by position. Landed files instead require
that malformed lines be rejected and that fields be resolved from each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either double-quoted, with embedded quotes doubled, or contains no quote or comma.
# The quantifiers are possessive so that long fields need no backtracking stack.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_NUMBER_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0++)?\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_record`` field and unescape embedded ones."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_header(line: Column) -> Column:
    """Return the column names in a header line, or an empty array if it is empty or malformed."""
    names = F.when(line != "", F.transform(split_record(line), unquote))
    return F.coalesce(names, F.array().cast("array<string>"))


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse a field as ``sql_type``. Empty text and numbers not in plain notation become null."""
    if sql_type == "string":
        return F.when(text != "", text)
    if sql_type == "double":
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(sql_type))
    return F.when(
        text.rlike(_INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(sql_type)
    )


def format_plain_number(value: Column) -> Column:
    """Format a double without scientific notation so it round-trips through ``parse_value``."""
    text = value.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large = F.concat(
        F.left(padded, exponent + 1), F.lit("."), F.substr(padded, exponent + 2)
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    sign = F.when(value < 0, "-").otherwise("")
    expanded = F.concat(sign, F.when(exponent > 0, large).otherwise(small))
    return F.when(text.contains("E"), expanded).otherwise(text)
