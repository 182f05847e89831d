"""Search and suggestions by similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators.vectors import nearest_by_cosine
from vitrine.sources.tables import load


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten most similar vectors of every vector."""
    return nearest_by_cosine(load(spark, base, "embeddings"))
