"""Benchmark decontamination by a broadcast set of word windows.

Every run of ``window`` words of a benchmark item becomes a hashed entry of a set that each
task holds in memory. The word windows of all documents are looked up in it, and a hit
counts only if the words themselves agree. Texts never move: the shuffle carries hits.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.columns import NOT_WORD, ascii_lower, words_between
from vitrine.session import shared_dir
from vitrine.sources.tables import load

# Windows in one broadcast set; a larger benchmark is looked up in several sets.
BLOCK_WINDOWS = 250_000


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, lower-cased."""
    return words_between(ascii_lower(text), NOT_WORD)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items: ``hash``, ``run`` (their words) and ``items`` (ids).

    An item shorter than ``window`` words is one window; one without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")
    runs = items.select("item", "words", "length", starts).select("item", F.slice("words", F.col("start"), F.col("length")).alias("run"))
    return runs.groupBy("run").agg(F.collect_set("item").alias("items")).select(F.xxhash64("run").alias("hash"), "run", "items")


def _kept_ranges(spans: Column, n_words: Column) -> Column:
    """The ranges (first word from 1, number of words) that no span covers, in order."""
    kind = "struct<kept:array<struct<first:int,n:int>>,next:int>"
    ranges = lambda acc, upto: F.when(
        upto > acc["next"], F.concat(acc["kept"], F.array(F.struct(acc["next"].alias("first"), (upto - acc["next"]).alias("n"))))
    ).otherwise(acc["kept"])
    start = F.struct(F.array().alias("kept"), F.lit(1).alias("next")).cast(kind)
    step = lambda acc, s: F.struct(
        ranges(acc, s["start"]).alias("kept"), F.greatest(acc["next"], s["start"] + s["n"]).alias("next")
    ).cast(kind)
    return F.aggregate(F.sort_array(spans), start, step, lambda acc: ranges(acc, n_words + 1))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a benchmark window), ``kept`` (the ranges of other words) and ``items`` (ids
    of the items whose windows occur, sorted as strings).

    A NULL text has no words. Items without an id mark words but are not listed. Repeated
    rows each give a row. Other columns are ignored; an empty benchmark finds nothing.
    """
    shared_dir(docs.sparkSession)
    found = benchmark_windows(benchmark, window).checkpoint()
    sizes = found.groupBy(F.size("run").alias("n")).count().collect()  # one row per window length

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"), words(F.col("text")).alias("words"),
    )
    # One row per word; hashing and lookup of the window that begins there run in compiled code.
    rows = rows.select("row", "doc_id", "text_hash", "words", F.posexplode_outer("words").alias("pos", "word"))
    spans, items = [], []
    for n, count in sorted(map(tuple, sizes)):
        blocks = -(-count // BLOCK_WINDOWS)
        for b in range(blocks):
            # At most BLOCK_WINDOWS windows of at most ``window`` words.
            block = found.where((F.size("run") == n) & (F.pmod("hash", F.lit(blocks)) == b)).toDF("hash", f"run{len(spans)}", f"items{len(spans)}")
            run = F.slice("words", F.col("pos") + 1, n)
            rows = rows.join(F.broadcast(block), (F.xxhash64(run) == F.col("hash")) & (run == F.col(f"run{len(spans)}")), "left").drop("hash")
            items.append(F.col(f"items{len(spans)}"))
            spans.append(F.when(items[-1].isNotNull(), F.struct((F.col("pos") + 1).alias("start"), F.lit(n).alias("n"))))
    none = F.lit(None).cast("struct<start:int,n:int>"), F.lit(None).cast("array<string>")
    # Besides the hits, one row of every document goes on, so that none is lost.
    first = F.coalesce("pos", F.lit(0)) == 0
    rows = rows.where(reduce(or_, [i.isNotNull() for i in items], first))
    rows = rows.select(
        "row", "doc_id", "text_hash", F.size("words").alias("n_words"),
        F.array_compact(F.array(none[0], *spans)).alias("spans"), F.flatten(F.array_compact(F.array(none[1], *items))).alias("items"),
    )
    per_doc = rows.groupBy("row", "doc_id", "text_hash", "n_words").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    per_doc = per_doc.withColumn("kept", _kept_ranges(F.col("spans"), F.col("n_words")))
    n_kept = F.aggregate("kept", F.lit(0), lambda acc, r: acc + r["n"])
    return per_doc.select("doc_id", "text_hash", "n_words", (F.col("n_words") - n_kept).alias("n_hit"), "kept", "items")


def _joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64(F.col("d.text").cast("string")) == F.col("f.text_hash"))
    return docs.alias("d").join(found.alias("f"), same, how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all its columns, without the documents that hold a benchmark window."""
    return _joined(docs, find_hits(docs, benchmark, window).where("n_hit > 0"), "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with all its columns; benchmark windows are cut out of the texts, each word
    with what separates it from the next."""
    found = find_hits(docs, benchmark, window).where("n_hit > 0").select("doc_id", "text_hash", "kept").distinct()
    text = F.col("d.text").cast("string")
    # Cut before each word that follows a separator; what stands before the first word stays.
    pieces = F.split(text, f"(?<={NOT_WORD})(?!{NOT_WORD})")
    lead = F.when(text.rlike(f"^{NOT_WORD}"), 1).otherwise(0)
    left = F.flatten(F.transform("f.kept", lambda r: F.slice(pieces, r["first"] + lead, r["n"])))
    left = F.array_join(F.concat(F.slice(pieces, 1, lead), left), "")
    cut = F.when(F.col("f.kept").isNull(), F.col("d.text")).otherwise(left)
    return _joined(docs, found, "left").select(*[cut.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the number of its words that occur in benchmark passages of ten
    words, and a digest of the items they come from."""
    found = find_hits(load(spark, base, "documents"), load(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
