"""Sinks: exporting a table in several file formats, saving a catalog table, and handing
rows to an external writer one connection per partition.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from vitrine.sources.files import write_table, write_text_lines

EXPORT_FORMATS = ("parquet", "orc", "json", "csv", "text")
# Text formats write timestamps with microseconds and an offset, so they read back exactly.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_files(df: DataFrame, root: str) -> dict[str, str]:
    """Write ``df`` under ``root`` once per format (Parquet, ORC, JSON Lines, CSV with header,
    text lines joined by ``;``); a rerun replaces every folder. Returns the folder per format.

    Every format but text reads back exactly; for CSV use :func:`vitrine.sources.files.read_csv_export`.

    ``df`` is computed once, into Parquet; the other formats are written from that Parquet
    copy, so an expensive ``df`` (a de-duplication shuffle, say) is not recomputed per format.
    """
    paths = {fmt: f"{root.rstrip('/')}/{fmt}" for fmt in EXPORT_FORMATS}
    write_table(df, paths["parquet"], "parquet")
    written = df.sparkSession.read.schema(df.schema).parquet(paths["parquet"])
    write_table(written, paths["orc"], "orc")
    write_table(written, paths["json"], "json", timestampFormat=TEXT_TIMESTAMP_FORMAT)
    write_table(written, paths["csv"], "csv", header=True, timestampFormat=TEXT_TIMESTAMP_FORMAT,
                ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    write_text_lines(written, paths["text"], ";")
    return paths


def save_catalog_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as catalog table ``name`` with its data at ``path``, replacing an earlier
    table of that name, and return the table read back by name."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


class Connection(Protocol):
    """What a writer opened per partition must offer."""

    def upsert(self, rows: list[dict]) -> None: ...

    def commit(self) -> None: ...

    def close(self) -> None: ...


def deliver_per_partition(
    df: DataFrame, open_connection: Callable[[int], Connection], batch_size: int = 1000
) -> None:
    """Hand every row of ``df`` to an external writer, one connection per partition.

    ``open_connection(partition_id)`` runs on the executor. Rows go in batches of
    ``batch_size``; the connection commits after the last batch and is closed whether the
    task succeeds or fails. Spark retries failed tasks, so the writer must be idempotent:
    keyed writes where a redelivered row replaces itself.
    """

    def run(rows: Iterator[Row]) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        conn = open_connection(ctx.partitionId() if ctx else 0)
        try:
            batch: list[dict] = []
            for r in rows:
                batch.append(r.asDict())
                if len(batch) >= batch_size:
                    conn.upsert(batch)
                    batch = []
            if batch:
                conn.upsert(batch)
            conn.commit()
        finally:
            conn.close()

    df.foreachPartition(run)


class LandingFile:
    """A connection that leaves its partition's rows as one file of JSON lines.

    The file takes its final name on commit. A repeated task writes the same name, so a
    partition is never there twice, and a failed one leaves nothing.
    """

    def __init__(self, folder: str, partition: int):
        self.files, root = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))
        self.files.create_dir(root, recursive=True)
        self.final, self.temporary = f"{root}/part-{partition:05d}.json", f"{root}/.part-{uuid.uuid4().hex}"
        self.out = self.files.open_output_stream(self.temporary)

    def upsert(self, rows: list[dict]) -> None:
        self.out.write("".join(json.dumps(row, default=str, ensure_ascii=False) + "\n" for row in rows).encode())

    def commit(self) -> None:
        self.out.close()
        self.files.move(self.temporary, self.final)
        self.temporary = None

    def close(self) -> None:
        self.out.close()
        if self.temporary:
            self.files.delete_file(self.temporary)


def deliver_to_landing(df: DataFrame, target: str) -> None:
    """Deliver ``df`` as files under ``target``, in a folder of its own named for the time."""
    folder = f"{target.rstrip('/')}/delivery={time.time_ns()}"
    deliver_per_partition(df, lambda partition: LandingFile(folder, partition))


def read_landing(spark: SparkSession, target: str, schema: StructType, key: str) -> DataFrame:
    """One row for each ``key`` ever delivered to ``target``, from its latest delivery.

    Values that JSON cannot hold exactly (decimals, timestamps) are stored as text; declare
    them as strings in ``schema`` and cast.
    """
    rows = spark.read.schema(StructType([*schema, StructField("delivery", LongType())])).json(target)
    latest = F.max_by(F.struct(*schema.fieldNames()), "delivery")
    return rows.groupBy(F.col(key).alias("_key")).agg(latest.alias("_row")).select("_row.*")
