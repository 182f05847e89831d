"""Bounded samples of labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.columns import in_training_fold


# UTF-8 bytes of text that a sample holds at most.
MOST_BYTES = 100_000_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_bytes: int = MOST_BYTES
) -> list[tuple[str, int, object]]:
    """Up to ``per_class`` (text, label, doc_id) triples of each class from the training fold, in a
    repeatable random order.

    Labels that are neither 0 nor 1 teach nothing. A document labelled twice is taken with
    its smaller label. A NULL text is taken as empty. Of rows that share an id, one is taken.
    Documents are taken in that order while their texts fit in ``most_bytes`` together.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & in_training_fold(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    draw = F.xxhash64(F.lit("sample"), F.col("doc_id"))
    chosen = [known.where(F.col("label") == c).orderBy(draw).limit(per_class) for c in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).withColumn("draw", draw)
    # At most 2 * ``per_class`` ids.
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "draw", "label").agg(F.min("text").alias("text"))
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy("draw", "doc_id"))
    rows = rows.withColumn("bytes", so_far).where(F.col("bytes") <= most_bytes).select("draw", "text", "label", "doc_id").toPandas()
    rows = rows.sort_values(["draw", "text"])
    return list(zip(rows["text"], rows["label"].tolist(), rows["doc_id"].tolist()))
