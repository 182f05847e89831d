"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters between words, as Java regular expressions: ASCII white space, or all of ASCII
# but letters and digits.
SPACE = r"[\x20\x09-\x0D]"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def words_between(text: Column, separator: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separator`` characters.

    Splitting takes time in proportion to the text; extracting all matches of a pattern
    copies the text for each match.
    """
    return F.array_remove(F.split(text, separator + "+"), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)


def in_training_fold(doc_id: Column) -> Column:
    """Whether a labelled document may teach a model: two thirds of all ids, by a checksum
    of the id. The other third is held out to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 3 != 1
