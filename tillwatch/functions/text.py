"""Predicates, cleaning functions and hash keys for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_LENGTH = 40


def is_non_empty(name: str) -> Column:
    """Return whether an id column is neither null nor empty."""
    return F.col(name).isNotNull() & (F.col(name) != "")


def strip_single_quotes(name: str) -> Column:
    """Strip at most one leading and one trailing single quote, even if unpaired."""
    text = F.col(name)
    has_leading = text.startswith("'")
    has_trailing = text.endswith("'")
    offset = has_leading.cast("int")
    stripped = text.substr(
        offset + 1, F.length(text) - offset - has_trailing.cast("int")
    )
    return F.when(has_leading | has_trailing, stripped).otherwise(text)


def stable_key(*values: Column) -> Column:
    """Hash the values into a deterministic hexadecimal id, so a replayed row keeps its id.

    The values are JSON-encoded to distinguish null from empty strings and keep field boundaries.
    """
    encoded = F.to_json(F.array(*[value.cast("string") for value in values]))
    return F.substring(F.sha2(encoded, 256), 1, KEY_LENGTH)
