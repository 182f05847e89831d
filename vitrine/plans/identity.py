"""The same person under several records: double registrations, and links between registers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitrine.operators.components import component_roots
from vitrine.operators.dedup import distinct_by_key
from vitrine.plans._common import distinct_customers
from vitrine.sources.tables import load


def identity_groups(clientes: DataFrame) -> DataFrame:
    """Customers who share a tax id or email with others, directly or through a chain: ``id``,
    ``grupo``, the smallest id of the group, and ``tamanho``, its number of customers.

    Tax ids count by their digits, if there are 11; emails in lower case without outer spaces,
    if they have one @ between two texts. Everybody with the same value is linked to the
    smallest id that has it, so a value shared by very many makes no more links than customers.
    """
    people = distinct_customers(clientes, ["cpf", "email"])
    digits, email = F.regexp_replace("cpf", "[^0-9]", ""), F.lower(F.trim("email"))
    values = F.array(
        F.when(F.length(digits) == 11, F.concat(F.lit("cpf "), digits)),
        F.when(email.rlike(r"\A[^@]+@[^@]+\z"), F.concat(F.lit("email "), email)),
    )
    held = people.select("id", F.explode(F.array_compact(values)).alias("value"))
    links = held.join(held.groupBy("value").agg(F.min("id").alias("a")), "value").where("id > a").select("a", F.col("id").alias("b"))
    others = component_roots(links).select(F.col("node").alias("id"), F.col("root").alias("grupo"))
    sizes = others.groupBy("grupo").agg((F.count(F.lit(1)) + 1).alias("tamanho"))
    members = others.unionByName(sizes.select(F.col("grupo").alias("id"), "grupo"))
    return members.join(sizes, "grupo").select("id", "grupo", "tamanho")


def shared_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return identity_groups(load(spark, base, "clientes"))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, with single spaces; NULL if nothing is left."""

    def plain(name: str | None) -> str | None:
        letters = unicodedata.normalize("NFD", (name or "").lower())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split()) or None

    return names.map(plain, na_action="ignore")


def _names(rows: DataFrame, state: str) -> DataFrame:
    """``rows`` with ``_uf`` and ``_name`` as they are compared."""
    plain = rows.select("nome").distinct().select(F.col("nome").alias("_raw"), plain_name("nome").alias("_name"))
    return rows.join(plain, F.col("nome") == F.col("_raw"), "left").drop("_raw").withColumn("_uf", F.upper(F.trim(state)))


def _one_letter_less(name: Column) -> Column:
    """``name``, and it without each of its characters: names one edit apart share one of these."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.array_append(without, name))


def link_names(cadastros: DataFrame, clientes: DataFrame) -> DataFrame:
    """Each registration with the shop's customers of the same state whose name is at most one
    edit away: how many there are, and the id if there is just one.

    Names are compared without case, accents and extra spaces. Equal names travel as one, so a
    name shared by very many people is compared once.
    """
    registered = _names(distinct_by_key(cadastros, ["id_cliente", "uf_cliente"], ["nome"]), "uf_cliente")
    shop = _names(distinct_customers(clientes, ["nome", "uf"]), "uf").where("_name IS NOT NULL AND _uf <> ''")
    shop = shop.groupBy("_uf", "_name").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id"))
    wanted = registered.where("_name IS NOT NULL AND _uf <> ''").select("_uf", F.col("_name").alias("_wanted")).distinct()
    keys = wanted.withColumn("_key", F.explode(_one_letter_less(F.col("_wanted"))))
    pairs = keys.join(shop.withColumn("_key", F.explode(_one_letter_less(F.col("_name")))), ["_uf", "_key"])
    pairs = pairs.where(F.levenshtein("_wanted", "_name") <= 1).select("_uf", "_wanted", "_name", "_n", "_id").distinct()
    found = pairs.groupBy("_uf", F.col("_wanted").alias("_name")).agg(F.sum("_n").alias("_n"), F.min("_id").alias("_id"))
    linked = registered.join(found, ["_uf", "_name"], "left")
    return linked.select("id_cliente", "uf_cliente", F.coalesce("_n", F.lit(0)).alias("candidatos"), F.when(F.col("_n") == 1, F.col("_id")).alias("id_loja"))


def link_registers(spark: SparkSession, base: str) -> DataFrame:
    return link_names(load(spark, base, "cadastros"), load(spark, base, "clientes"))


LINK_REGISTERS_SQL = r"""
WITH r AS (SELECT DISTINCT id_cliente, uf_cliente, upper(trim(uf_cliente)) AS uf,
                  trim(regexp_replace(strip_accents(lower(nome)), '\s+', ' ', 'g')) AS nome FROM cadastros),
c AS (SELECT DISTINCT id, upper(trim(uf)) AS uf, trim(regexp_replace(strip_accents(lower(nome)), '\s+', ' ', 'g')) AS nome FROM clientes),
m AS (SELECT r.id_cliente, r.uf_cliente, c.id FROM r JOIN c ON r.uf = c.uf AND levenshtein(r.nome, c.nome) <= 1
      WHERE r.uf <> '' AND r.nome <> '' AND c.nome <> '')
SELECT r.id_cliente, r.uf_cliente, count(m.id) AS candidatos, CASE WHEN count(m.id) = 1 THEN min(m.id) END AS id_loja
FROM r LEFT JOIN m USING (id_cliente, uf_cliente) GROUP BY ALL
"""
