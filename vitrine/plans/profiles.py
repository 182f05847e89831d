"""Customer profile reports over the interest array and the holdings map.

Profiles promise that rows sharing ``id`` are copies; each report keeps one row per id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedup import distinct_by_key
from vitrine.operators.nested import explode_positions, map_rows
from vitrine.sources.tables import load

_PROFILES_SQL = "(SELECT DISTINCT * FROM perfis)"


def audience(perfis: DataFrame, asset: str = "FIIs", interests: Sequence[str] = ("Livros", "Economia")) -> DataFrame:
    """Holders of ``asset`` who list any of ``interests`` exactly (case and accents matter)."""
    wanted = list(interests)
    has_asset = F.coalesce(F.map_contains_key("carteira_investimentos", F.lit(asset)), F.lit(False))
    has_interest = F.coalesce(F.exists("interesses", lambda x: x.isin(wanted)), F.lit(False))
    # Copies are identical, so filtering before they are removed keeps the same people.
    kept = distinct_by_key(perfis.where(has_asset & has_interest), ["id"], ["nome", "interesses", "carteira_investimentos"])
    return kept.select(
        "id", "nome", F.lit(asset).alias("ativo"),
        F.element_at("carteira_investimentos", F.lit(asset)).alias("valor"), "interesses",
    )


def campaign_audience(spark: SparkSession, base: str) -> DataFrame:
    return audience(load(spark, base, "perfis"))


CAMPAIGN_AUDIENCE_SQL = f"""
SELECT id, nome, 'FIIs' AS ativo, carteira_investimentos['FIIs'] AS valor, interesses
FROM {_PROFILES_SQL}
WHERE coalesce(map_contains(carteira_investimentos, 'FIIs'), false)
  AND coalesce(list_has_any(interesses, ['Livros', 'Economia']), false)
"""


def interests_long(perfis: DataFrame) -> DataFrame:
    """One row per interest with its 1-based position; profiles without interests keep one NULL row."""
    people = distinct_by_key(perfis, ["id"], ["nome", "interesses"])
    return explode_positions(people, "interesses", "posicao", "interesse", keep_empty=True)


def explode_interests(spark: SparkSession, base: str) -> DataFrame:
    return interests_long(load(spark, base, "perfis"))


EXPLODE_INTERESTS_SQL = f"""
SELECT id, nome, CAST(i AS INTEGER) AS posicao, interesses[i] AS interesse
FROM {_PROFILES_SQL}, range(1, len(interesses) + 1) t(i)
WHERE len(interesses) > 0
UNION ALL
SELECT id, nome, NULL, NULL FROM {_PROFILES_SQL} WHERE interesses IS NULL OR len(interesses) = 0
"""


def portfolio_long(perfis: DataFrame) -> DataFrame:
    """One row per holdings entry: asset class and amount; NULL or empty maps give no row."""
    people = distinct_by_key(perfis, ["id"], ["carteira_investimentos"])
    return map_rows(people, "carteira_investimentos", "ativo", "valor").select("id", "ativo", "valor")


def explode_portfolio(spark: SparkSession, base: str) -> DataFrame:
    return portfolio_long(load(spark, base, "perfis"))


EXPLODE_PORTFOLIO_SQL = f"""
SELECT id, unnest(map_keys(carteira_investimentos)) AS ativo, unnest(map_values(carteira_investimentos)) AS valor
FROM {_PROFILES_SQL}
"""


def holdings_summary(perfis: DataFrame) -> DataFrame:
    """Per asset class: profiles holding a non-NULL amount, their total and mean."""
    entries = portfolio_long(perfis)
    agg = entries.groupBy("ativo").agg(F.count("valor").alias("holders"), F.sum("valor").alias("total"))
    mean = F.when(F.col("holders") > 0, F.col("total") / F.col("holders"))
    return agg.select("ativo", "holders", "total", mean.alias("media"))


def holdings_by_asset(spark: SparkSession, base: str) -> DataFrame:
    return holdings_summary(load(spark, base, "perfis"))


HOLDINGS_BY_ASSET_SQL = f"""
WITH e AS ({EXPLODE_PORTFOLIO_SQL})
SELECT ativo, count(valor) AS holders, sum(valor) AS total,
       CASE WHEN count(valor) > 0 THEN sum(valor) / count(valor) END AS media
FROM e GROUP BY ativo
"""


def normalised_name(name):
    """Lower case with spaces and tabs trimmed and runs of them collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))


def name_mismatches(clientes: DataFrame, perfis: DataFrame) -> DataFrame:
    """Customers whose profile name differs from their register name, flagging whether the
    two agree once case and spacing are normalised (a cosmetic difference) or not."""
    people = distinct_by_key(clientes, ["id"], ["nome"]).withColumnRenamed("nome", "nome_cliente")
    profiles = distinct_by_key(perfis, ["id"], ["nome"]).withColumnRenamed("nome", "nome_perfil")
    both = people.join(profiles, "id").where(
        F.col("nome_cliente").isNotNull() & F.col("nome_perfil").isNotNull() & (F.col("nome_cliente") != F.col("nome_perfil"))
    )
    same = normalised_name(F.col("nome_cliente")) == normalised_name(F.col("nome_perfil"))
    return both.select("id", "nome_cliente", "nome_perfil", same.alias("mesmo_nome_normalizado"))


def profile_register_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return name_mismatches(load(spark, base, "clientes"), load(spark, base, "perfis"))


PROFILE_REGISTER_MISMATCH_SQL = """
WITH c AS (SELECT DISTINCT id, nome AS nome_cliente FROM clientes),
p AS (SELECT DISTINCT id, nome AS nome_perfil FROM perfis)
SELECT c.id, nome_cliente, nome_perfil,
       lower(trim(regexp_replace(nome_cliente, '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(nome_perfil, '\\s+', ' ', 'g')))
         AS mesmo_nome_normalizado
FROM c JOIN p ON c.id = p.id
WHERE nome_cliente IS NOT NULL AND nome_perfil IS NOT NULL AND nome_cliente <> nome_perfil
"""
