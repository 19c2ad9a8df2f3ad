"""Label normalisation and canonical keys for matching spelling variants."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    coalesce,
    concat_ws,
    contains,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sequence,
    size,
    transform,
    trim,
    upper,
    when,
)

# Unicode character substituted for bytes that fail to decode.
REPLACEMENT_CHARACTER = "\ufffd"

# Canonical key for the United States and its case-sensitive aliases.
USA_KEY = "USA"
USA_SPELLINGS = (
    "EE. UU.",
    "EE.UU.",
    "EE UU",
    "ESTADOS UNIDOS",
    "Estados Unidos",
    "United States",
    "USA",
)


def tidy(label: Column | str) -> Column:
    """Trim surrounding spaces, then collapse each run of ASCII whitespace to a single space."""
    trimmed = trim(label)
    # Few labels need the regex, and these substring checks cost a fifth as much.
    needs_cleanup = reduce(operator.or_, map(trimmed.contains, ("  ", *"\t\n\v\f\r")))
    return when(needs_cleanup, regexp_replace(trimmed, r"\s+", " ")).otherwise(trimmed)


def label_key(label: Column | str) -> Column:
    """Build an uppercase key of letters, numbers and single spaces, preserving accents."""
    cleaned = regexp_replace(label, r"[^\p{L}\p{N} ]", "")
    key = when(cleaned.contains("  "), regexp_replace(cleaned, " +", " ")).otherwise(
        cleaned
    )
    return upper(key)


def country_key(country: Column) -> Column:
    """Build the key for a whitespace-normalised country label, mapping USA aliases to one key."""
    return when(country.isin(*USA_SPELLINGS), USA_KEY).otherwise(label_key(country))


def zipcode_key(zipcode: Column) -> Column:
    """Build the key for a zipcode. Most order lines have none and map to the empty string."""
    return coalesce(label_key(zipcode), lit(""))


def is_corrupt(label: Column | str) -> Column:
    """Check whether a label contains the Unicode replacement character. Return false for null."""
    return coalesce(contains(label, lit(REPLACEMENT_CHARACTER)), lit(False))


def normalise_access_key(text: Column | str) -> Column:
    """Lowercase and right-trim a manually maintained email or market for comparison."""
    return lower(rtrim(text))


def snake_case(header: Column) -> Column:
    """Turn a display header such as ``Days for shipping (real)`` into a column name."""
    trimmed = lower(regexp_replace(header, r"(?U)^\s+|\s+$", ""))
    underscored = regexp_replace(trimmed, r"(?U)[\s/-]", "_")
    return regexp_replace(regexp_replace(underscored, "[^a-z0-9_]", ""), "__+", "_")


def unique_names(names: Column) -> Column:
    """Rename duplicates in an array using the smallest unused suffix (``_1``, ``_2``, ...)."""

    def append_unique(acc: Column, name: Column) -> Column:
        candidates = transform(
            sequence(lit(1), size(acc)), lambda n: concat_ws("_", name, n)
        )
        first_unused = array_except(candidates, acc)[0]
        unique_name = when(array_contains(acc, name), first_unused).otherwise(name)
        return array_append(acc, unique_name)

    return aggregate(names, array().cast("array<string>"), append_unique)
