"""From raw documents to training shards: five stages, each on what the one before it kept.

1. The quality classifier rejects junk.
2. Of near duplicates, one document stays.
3. Documents that hold benchmark passages go, so that benchmarks still measure something.
4. Sources are mixed to their target weights; a document may be repeated.
5. The mix is cut into contiguous shards of equal size.

Each stage takes ``(spark, docs, base)``, ``base`` being the folder with the tables, and its
result is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.decontamination import drop_contaminated
from vitrine.llm.mixing import mix
from vitrine.llm.quality import drop_low_quality
from vitrine.llm.sharding import assign_shards
from vitrine.llm.simhash import drop_near_duplicates
from vitrine.session import run_dir
from vitrine.sources.tables import load

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_low_quality(docs, load(spark, base, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_contaminated(docs, load(spark, base, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return mix(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mix with a ``shard`` from 0 to 23 for each row."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", keep_clean_of_benchmarks),
    ("mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of ``base``. The result lies in a fresh folder under the
    shared checkpoint folder; what a stage wrote is removed once the next one is done."""
    folder, docs = run_dir(spark, "corpus"), load(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number - 1}")
            finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(finished, True)
    return docs
