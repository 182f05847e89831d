"""The main text of web pages: articles without menus, adverts, notices, forms and comments."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.block_labeller import label_pages, train_labeller
from vitrine.llm.layouts import MAIN_MARK, PHRASES, training_page
from vitrine.llm.page_blocks import page_blocks
from vitrine.sources.tables import load


def learn_layouts(texts: list[str], pages: int = 700, seed: int = 11) -> dict[str, np.ndarray]:
    """A block labeller trained on ``pages`` made-up layouts around the sentences of ``texts``."""
    sentences = [t for t in texts if t] or [p for phrases in PHRASES.values() for p in phrases]
    rng = random.Random(seed)
    made = [page_blocks(training_page(rng, sentences)) for _ in range(pages)]
    labels = [np.array([MAIN_MARK in b.text for b in page], float) for page in made]
    made = [[b._replace(text=b.text.replace(MAIN_MARK, "") or "-") for b in page] for page in made]
    return train_labeller(made, labels)


def sample_sentences(pages: DataFrame, sample: int, html: str = "html") -> list[str]:
    """Texts of up to ``sample`` pages, cut into pieces of at most 200 words."""
    draw = F.xxhash64(F.lit("layout"), F.col("page_id"), F.col(html))
    rows = pages.where(F.col(html).isNotNull()).orderBy(draw).select(html).limit(sample).collect()
    words = [b.text.split() for r in rows for b in page_blocks(r[0])]
    return [" ".join(w[i : i + 200]) for w in words for i in range(0, len(w), 200)]


def _text_batches(batches: Iterator[pa.RecordBatch], weights: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(h.as_py()) for h in batch["html"]]
        texts = ["\n".join(b.text for b, main in zip(p, own) if main) for p, own in zip(pages, label_pages(weights, pages))]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame, sample: int = 200) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in characters.

    Blocks of the main text stand on lines of their own, in page order. A NULL or empty page
    has an empty text. The labeller is trained on layouts filled from at most ``sample``
    pages and then reads every page whole. Repeated rows each give a row. Other columns are
    ignored; an empty table gives an empty result.
    """
    weights = learn_layouts(sample_sentences(pages, sample))
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    texts = rows.mapInArrow(partial(_text_batches, weights=weights), f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(load(spark, base, "pages"))
