"""Football teams: championship tables, and what sponsors get for their money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.dedup import distinct_by_key
from vitrine.operators.nested import map_rows
from vitrine.sources.tables import load


def standings(equipes: DataFrame) -> DataFrame:
    """One row per team with points, position, goals and top scorer.

    Level teams share a position and the next one skips. A team with incomplete statistics has
    no position and takes none from the others. Of level scorers the first in the list counts.
    """
    teams = distinct_by_key(equipes, ["id"], ["campeonato", "time", "estatisticas", "jogadores"])
    won, drawn, lost = (F.col(f"estatisticas.{c}").cast("long") for c in ("vitorias", "empates", "derrotas"))
    complete = (won + drawn + lost).isNotNull()
    scorers = F.filter("jogadores", lambda p: p["gols"].isNotNull())
    ranked = F.transform(scorers, lambda p, i: F.struct(p["gols"].alias("gols"), (-i).alias("place"), p["nome"].alias("nome")))
    table = Window.partitionBy("campeonato", "_complete").orderBy(F.desc("pontos"), F.desc("_won"))
    return teams.select(
        "campeonato", "id", "time",
        (won + drawn + lost).alias("jogos"),
        F.when(complete, 3 * won + drawn).alias("pontos"),
        F.coalesce(F.aggregate(scorers, F.lit(0).cast("long"), lambda total, p: total + p["gols"]), F.lit(0)).alias("gols"),
        F.array_max(ranked)["nome"].alias("artilheiro"),
        won.alias("_won"), complete.alias("_complete"),
    ).withColumn("posicao", F.when(F.col("_complete"), F.rank().over(table))).select("campeonato", "id", "time", "jogos", "pontos", "posicao", "gols", "artilheiro")


def championship_standings(spark: SparkSession, base: str) -> DataFrame:
    return standings(load(spark, base, "equipes"))


CHAMPIONSHIP_STANDINGS_SQL = """
WITH t AS (SELECT DISTINCT ON (id) * FROM equipes),
p AS (SELECT id, unnest(jogadores) AS j, unnest(range(len(jogadores))) AS i FROM t),
g AS (SELECT id, sum(j.gols) AS gols FROM p GROUP BY id),
a AS (SELECT id, j.nome AS nome FROM p WHERE j.gols IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY j.gols DESC, i) = 1),
s AS (SELECT *, estatisticas.vitorias AS v, estatisticas.vitorias + estatisticas.empates + estatisticas.derrotas AS jogos FROM t),
r AS (SELECT id, 3 * v + estatisticas.empates AS pontos,
             rank() OVER (PARTITION BY campeonato ORDER BY 3 * v + estatisticas.empates DESC, v DESC) AS posicao
      FROM s WHERE jogos IS NOT NULL)
SELECT campeonato, id, time, jogos, pontos, posicao, coalesce(gols, 0) AS gols, nome AS artilheiro
FROM s LEFT JOIN r USING (id) LEFT JOIN g USING (id) LEFT JOIN a USING (id)
"""


def return_on_sponsoring(equipes: DataFrame) -> DataFrame:
    """Per sponsor: teams backed, contract values, wins of these teams and the price of a win.

    Sponsors are compared in upper case without outer spaces. A team that lists one under two
    spellings counts once, with both values.
    """
    teams = distinct_by_key(equipes, ["id"], ["estatisticas", "patrocinadores"])
    deals = map_rows(teams.select("id", F.col("estatisticas.vitorias").alias("_won"), "patrocinadores"), "patrocinadores", "_name", "_value")
    per_team = deals.groupBy("id", F.upper(F.trim("_name")).alias("patrocinador")).agg(F.sum("_value").alias("_value"), F.max("_won").alias("_won"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    out = per_team.groupBy("patrocinador").agg(F.count(F.lit(1)).alias("times"), total("_value").alias("investido"), total("_won").alias("vitorias"))
    return out.withColumn("custo_por_vitoria", F.when(F.col("vitorias") != 0, F.col("investido") / F.col("vitorias")))


def sponsor_return(spark: SparkSession, base: str) -> DataFrame:
    return return_on_sponsoring(load(spark, base, "equipes"))


SPONSOR_RETURN_SQL = """
WITH t AS (SELECT DISTINCT ON (id) * FROM equipes),
d AS (SELECT id, estatisticas.vitorias AS v, unnest(map_keys(patrocinadores)) AS k, unnest(map_values(patrocinadores)) AS x FROM t),
p AS (SELECT id, upper(trim(k)) AS patrocinador, sum(x) AS x, max(v) AS v FROM d GROUP BY ALL)
SELECT patrocinador, count(*) AS times, coalesce(sum(x), 0)::BIGINT AS investido, coalesce(sum(v), 0)::BIGINT AS vitorias,
       CASE WHEN sum(v) <> 0 THEN coalesce(sum(x), 0)::DOUBLE / sum(v) END AS custo_por_vitoria
FROM p GROUP BY patrocinador
"""
