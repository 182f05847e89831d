"""The benefit register as monthly text files that analysts query by one name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import run_dir
from vitrine.sources import schemas
from vitrine.sources.tables import load

MONTH = "mes_competencia"


def write_months(beneficios: DataFrame, path: str) -> None:
    """Lay out the register as Latin-1 text files, separated by semicolons, in a folder for each
    month. A character that Latin-1 lacks becomes one question mark."""
    texts = {f.name: F.regexp_replace(f.name, r"[^\x{00}-\x{FF}]", "?") for f in schemas.BENEFITS if f.dataType.typeName() == "string"}
    writer = beneficios.withColumns(texts).hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH)
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer.options(header=True, sep=";", encoding="ISO-8859-1", **keep_spaces).csv(path)


def publish_months(spark: SparkSession, path: str, name: str) -> None:
    """Make the files under ``path`` a catalog table called ``name``, with its columns and types.

    A query for some months opens only their folders. New months are found when the table is
    published again; an earlier table of that name is replaced, its files stay.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.BENEFITS)
    # Quoted empty text is text; NULL is an empty field. Only a parser can tell where rows end.
    options = "header 'true', sep ';', encoding 'ISO-8859-1', multiLine 'true', nullValue '\\0'"
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    spark.sql(f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING csv OPTIONS ({options}) PARTITIONED BY ({MONTH}) LOCATION '{path}'", args={"name": name})
    spark.sql(f"MSCK REPAIR TABLE {name}")


def benefit_register_source(spark: SparkSession, base: str, path: str | None = None, name: str = "registro_beneficios") -> DataFrame:
    path = path or run_dir(spark, "benefit_register")
    write_months(load(spark, base, "beneficios"), path)
    publish_months(spark, path, name)
    return spark.table(name).select(*schemas.BENEFITS.fieldNames())


BENEFIT_REGISTER_SOURCE_SQL = "SELECT * FROM beneficios"
