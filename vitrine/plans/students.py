"""Grades of students, with each course as a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedup import distinct_by_key
from vitrine.sources.tables import load


def best_grades(alunos: DataFrame, bonus: int = 5, courses: Sequence[str] | None = None) -> DataFrame:
    """One row per student: ``id``, ``nome``, and for each course the best grade plus ``bonus``.

    Course names are compared without outer spaces and upper-cased. Without ``courses``, the
    columns are all courses that occur, in order of their names. Students without any grade
    stay, with NULL in every course.
    """
    people = distinct_by_key(alunos, ["id"], ["nome", "cursos"])
    taken = people.select("id", "nome", F.explode_outer("cursos").alias("_c"))
    taken = taken.select("id", "nome", F.upper(F.trim("_c.curso")).alias("_curso"), (F.col("_c.nota") + bonus).alias("_nota"))
    if courses is None:
        courses = sorted(r[0] for r in taken.where(F.col("_curso").isNotNull()).select("_curso").distinct().collect())
    return taken.groupBy("id", "nome").agg(*[F.max(F.when(F.col("_curso") == c, F.col("_nota"))).alias(c) for c in courses])


def bonus_pivot(spark: SparkSession, base: str) -> DataFrame:
    return best_grades(load(spark, base, "alunos"))
