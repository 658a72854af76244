"""Column expressions that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the word rules: a space, or one of tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
# Runs that single_spaced() has to change: any run but one plain space.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def single_spaced(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of words, counted as the spaces between them plus one; 0 for null or blank text."""

    def count(words: Column) -> Column:
        spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
        return F.when(words == "", F.lit(0)).otherwise(spaces + 1).cast("long")

    # As the argument of a lambda, the cleaned text is worked out once and not once per use.
    return F.element_at(F.transform(F.array(F.trim(single_spaced(text))), count), 1)


def unit_hash(seed: int, *columns: Column) -> Column:
    """A reproducible number in [0, 1) for each row, from a hash of the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(2**53))
