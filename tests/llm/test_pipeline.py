"""The corpus pipeline on a made-up corpus: every stage acts on what its predecessor kept."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS, invented_text


def test_stages(spark, tmp_path):
    rng = random.Random(7)
    passage = " ".join(f"exam{i}" for i in range(30))
    rows, labels = [], []
    for i in range(400):
        text = invented_text(rng, rng.randint(60, 120))
        rows.append((i, text.upper().replace(" ", "!! ") if i % 4 == 0 else text, "xx", f"s{i % 5}", 1))
        labels.append((i, int(i % 4 != 0), 0))
    rows += [(1000 + i, rows[i][1], "xx", "s1", 1) for i in range(1, 400, 40)]
    rows += [(2000, rows[2][1] + passage, "xx", "s1", 1), (3000, None, None, None, None), (3001, "", "xx", "s1", 0)]
    base = str(tmp_path)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.collect()}
        out = stage(spark, docs, base)
        assert out.columns == docs.columns + (["shard"] if name == "sharding" else [])
        out.write.parquet(f"{base}/out/{number}")
        docs = spark.read.parquet(f"{base}/out/{number}")
        after = {r.doc_id for r in docs.collect()}
        gone = before - after
        if name == "quality":
            assert {i for i in range(400) if i % 4 == 0} <= gone and not gone & {i for i in range(400) if i % 4}
        elif name == "near duplicates":
            assert gone - {3000, 3001} == {1000 + i for i in range(1, 400, 40)}
        elif name == "decontamination":
            assert gone == {2000}
    shards = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(shards) == 24 and max(shards) < 2 * min(shards)


def test_run(spark, tmp_path):
    base = str(tmp_path)
    spark.createDataFrame([(1, "a b c", "xx", "s", 5), (2, "a b c", "xx", "s", 5)], DOCUMENTS).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    out = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in out.collect()} == {1}
    folder = os.path.dirname(os.path.dirname(out.inputFiles()[0].removeprefix("file://")))
    assert os.listdir(folder) == [str(len(corpus_pipeline.STAGES) - 1)]
