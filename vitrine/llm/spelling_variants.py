"""Words of a corpus that differ by one letter, and the common form behind rare spellings.

Every word is marked with a terminator and rotated to each of its places. Two words that
differ by one letter have rotations that agree up to it: rotated so that the edited letter
comes last, ``colour`` and ``colonr`` both begin with ``r$colo``; ``color``, which lacks the
letter, has a rotation that is just that. So rotations are brought together by the text
before their last letter, next to the whole rotations that equal it. One such range holds at
most one whole word and one other for each letter of the alphabet, however large the corpus.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import ascii_lower, words_between
from vitrine.session import shared_dir

# Everything but letters, once A-Z are lower-cased.
NOT_LETTER = r"[^a-zÀ-ÿ]"
END = "$"


def word_counts(docs: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for all runs of letters, A-Z lower-cased, that are long and frequent enough."""
    words = docs.select(F.explode(words_between(ascii_lower(F.col("text")), NOT_LETTER)).alias("word"))
    words = words.where(F.char_length("word") >= least_chars)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def rotation_ranges(words: DataFrame) -> DataFrame:
    """Each word's rotations: whole ones, and those that skip the letter in last place.

    Dropping either of two equal neighbours gives the same word; ``first`` marks one of them,
    so that such a pair of words counts once.
    """
    at, before = F.col("at"), F.substring("word", F.lit(1), F.col("at"))
    places = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length("word"))))
    letter = lambda i: F.substring("word", i + 1, F.lit(1))
    whole = F.struct(F.concat(F.substring("word", at + 1, F.char_length("word")), F.lit(END), before).alias("range"), F.lit(True).alias("whole"), F.lit(True).alias("first"))
    skip = F.struct(
        F.concat(F.substring("word", at + 2, F.char_length("word")), F.lit(END), before).alias("range"),
        F.lit(False).alias("whole"),
        ((at == 0) | (letter(at) != letter(at - 1))).alias("first"),
    )
    both = F.when(at < F.char_length("word"), F.array(whole, skip)).otherwise(F.array(whole))
    return places.select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n) with others one letter away: ``word``, ``n_near``, their
    number, and ``best``, the most frequent of them (``word`` and ``minus_n``)."""
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "whole", "first")
    ranges = rotation_ranges(words).groupBy("range").agg(F.collect_list(member).alias("members")).where("size(members) > 1")
    me = F.col("me")
    near = F.filter("members", lambda other: (other["word"] != me["word"]) & (~other["whole"] | me["first"]) & (~me["whole"] | other["first"]))
    found = ranges.select("members", F.explode("members").alias("me")).select("me.word", near.alias("near")).where("size(near) > 0")
    best = F.array_min(F.transform("near", lambda other: F.struct(other["minus_n"].alias("minus_n"), other["word"].alias("word"))))
    return found.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for all words that have a form.

    Each form is at least twice as frequent as its word, so the largest count bounds the
    length of a chain; every round doubles the part of it that is done.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(log2(most), 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return roots


def spelling_variants(docs: DataFrame, least_chars: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are runs of Latin letters with A-Z lower-cased, at least ``least_chars`` long and
    found ``least_count`` times. ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter. ``form`` is the most frequent of these (of equal ones, the
    first in code-point order) if it is at least ``ratio`` (2 or more) times as frequent, else NULL;
    ``root`` is where forms of forms end, or the word itself.

    A NULL text has no words. Repeated rows count as often as they occur. Other columns are
    ignored; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    shared_dir(docs.sparkSession)
    words = word_counts(docs, least_chars, least_count).checkpoint()
    form_n = -F.col("best.minus_n")
    known = words.join(near_words(words), "word", "left")
    known = known.withColumn("form_n", F.when(form_n >= ratio * F.col("n"), form_n))
    known = known.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n").checkpoint()
    out = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
