"""Customer register reports: ages and bands, greetings, searches, defaults, format checks,
privacy (hashing and encryption) and batch scoring.

The register promises that rows sharing ``id`` are copies, so every report keeps one row per
id before computing. Dates are taken relative to an explicit ``as_of`` date, never the clock,
so reruns give the same answer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from vitrine.functions.dates import age_completed_years, age_days_method
from vitrine.functions.money import MONEY
from vitrine.functions.privacy import decrypt_token, encrypt_token, sha256_hex
from vitrine.functions.validation import cpf_malformed, email_malformed
from vitrine.operators.scoring import (
    apply_row_function,
    apply_vectorised,
    contains_word,
    greeting_function,
    linear_model,
    score_batches,
)
from vitrine.plans._common import CUSTOMER_COLUMNS, distinct_customers, distinct_orders, with_total
from vitrine.sources.tables import load

AS_OF = dt.date(2024, 1, 1)
_CUSTOMERS_SQL = "(SELECT DISTINCT * FROM clientes)"
_AGE_DAYS_SQL = "CAST(trunc((DATE '2024-01-01' - data_nasc) / 365.25) AS INTEGER)"
# Whole months from birth to 2024-01-01 (the 1st of a month), divided by 12 and rounded down.
_AGE_YEARS_SQL = (
    "CAST(floor(((2024 - year(data_nasc)) * 12 + (1 - month(data_nasc))"
    " - CASE WHEN day(data_nasc) > 1 THEN 1 ELSE 0 END) / 12) AS INTEGER)"
)


def with_age_bands(clientes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Approximate age (days / 365.25, truncated), adult flag at 18 and age band; NULL birth, NULL all."""
    people = distinct_customers(clientes, ["nome", "data_nasc"])
    age = age_days_method("data_nasc", as_of)
    band = (
        F.when(F.col("idade") < 12, "Criança")
        .when(F.col("idade") < 18, "Adolescente")
        .when(F.col("idade") < 60, "Adulto")
        .when(F.col("idade").isNotNull(), "Idoso")
    )
    return (
        people.withColumn("idade", age)
        .withColumn("is_adult", F.col("idade") >= 18)
        .withColumn("faixa_etaria", band)
        .select("id", "nome", "data_nasc", "idade", "is_adult", "faixa_etaria")
    )


def age_bands(spark: SparkSession, base: str) -> DataFrame:
    return with_age_bands(load(spark, base, "clientes"))


AGE_BANDS_SQL = f"""
WITH c AS (SELECT id, nome, data_nasc, {_AGE_DAYS_SQL} AS idade FROM {_CUSTOMERS_SQL})
SELECT id, nome, data_nasc, idade, idade >= 18 AS is_adult,
       CASE WHEN idade < 12 THEN 'Criança' WHEN idade < 18 THEN 'Adolescente'
            WHEN idade < 60 THEN 'Adulto' WHEN idade IS NOT NULL THEN 'Idoso' END AS faixa_etaria
FROM c
"""


def adults_per_city(clientes: DataFrame, min_age: int = 25, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct customers older than ``min_age`` (completed years on ``as_of``) per city as stored."""
    people = clientes.select("id", "cidade", age_completed_years("data_nasc", as_of).alias("_age"))
    kept = people.where(F.col("cidade").isNotNull() & (F.col("_age") > min_age))
    return kept.groupBy("cidade").agg(F.count_distinct("id").alias("pessoas"))


def people_per_city(spark: SparkSession, base: str) -> DataFrame:
    return adults_per_city(load(spark, base, "clientes"))


PEOPLE_PER_CITY_SQL = f"""
SELECT cidade, count(DISTINCT id) AS pessoas FROM clientes
WHERE cidade IS NOT NULL AND {_AGE_YEARS_SQL} > 25 GROUP BY cidade
"""


def greetings(clientes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """A greeting with the customer's name and age in completed years, built from native expressions."""
    people = distinct_customers(clientes, ["nome", "data_nasc"])
    age = age_completed_years("data_nasc", as_of)
    text = F.concat(F.lit("Olá, "), F.col("nome"), F.lit("! Você tem "), F.col("idade").cast("string"), F.lit(" anos."))
    return people.withColumn("idade", age).select("id", "nome", "idade", text.alias("saudacao"))


def customer_greeting(spark: SparkSession, base: str) -> DataFrame:
    return greetings(load(spark, base, "clientes"))


CUSTOMER_GREETING_SQL = f"""
WITH c AS (SELECT id, nome, {_AGE_YEARS_SQL} AS idade FROM {_CUSTOMERS_SQL})
SELECT id, nome, idade, 'Olá, ' || nome || '! Você tem ' || CAST(idade AS VARCHAR) || ' anos.' AS saudacao FROM c
"""


def search_flags(clientes: DataFrame) -> DataFrame:
    """Flag customers by text patterns, state list and birth decade; keep those with a true flag.

    Each flag tests the stored value (case-sensitive, untrimmed) and is NULL for a NULL value.
    """
    people = distinct_customers(clientes, ["nome", "email", "uf", "data_nasc"])
    flags = {
        "in_webmail": F.col("email").contains("webmail"),
        "starts_ana": F.col("nome").startswith("Ana"),
        "ends_test": F.col("email").endswith(".test"),
        "named_silva": F.col("nome").like("%Silva%"),
        "in_states": F.col("uf").isin("SP", "RJ", "MG"),
        "born_80s": F.col("data_nasc").between(F.lit(dt.date(1980, 1, 1)), F.lit(dt.date(1989, 12, 31))),
    }
    any_true = F.lit(False)
    for f in flags.values():
        any_true = any_true | F.coalesce(f, F.lit(False))
    out = people.select("id", "nome", "email", "uf", "data_nasc", *[c.alias(n) for n, c in flags.items()])
    return out.where(any_true)


def customer_search(spark: SparkSession, base: str) -> DataFrame:
    return search_flags(load(spark, base, "clientes"))


CUSTOMER_SEARCH_SQL = f"""
WITH f AS (
  SELECT id, nome, email, uf, data_nasc,
         contains(email, 'webmail') AS in_webmail, starts_with(nome, 'Ana') AS starts_ana,
         ends_with(email, '.test') AS ends_test, nome LIKE '%Silva%' AS named_silva,
         uf IN ('SP', 'RJ', 'MG') AS in_states,
         data_nasc BETWEEN DATE '1980-01-01' AND DATE '1989-12-31' AS born_80s
  FROM {_CUSTOMERS_SQL})
SELECT * FROM f
WHERE coalesce(in_webmail, false) OR coalesce(starts_ana, false) OR coalesce(ends_test, false)
   OR coalesce(named_silva, false) OR coalesce(in_states, false) OR coalesce(born_80s, false)
"""


def with_defaults(clientes: DataFrame) -> DataFrame:
    """Fill missing tax id, email, city and state with defaults, then recode listed state spellings."""
    people = distinct_customers(clientes)
    filled = people.fillna({"cpf": "NAO INFORMADO", "email": "NAO INFORMADO", "cidade": "NAO INFORMADA", "uf": "--"})
    return filled.replace({"sp": "SP", "Sp": "SP", "sP": "SP"}, subset=["uf"]).select(*CUSTOMER_COLUMNS)


def clean_customer_defaults(spark: SparkSession, base: str) -> DataFrame:
    return with_defaults(load(spark, base, "clientes"))


CLEAN_CUSTOMER_DEFAULTS_SQL = f"""
SELECT id, nome, data_nasc, coalesce(cpf, 'NAO INFORMADO') AS cpf, coalesce(email, 'NAO INFORMADO') AS email,
       coalesce(cidade, 'NAO INFORMADA') AS cidade,
       CASE WHEN uf IN ('sp', 'Sp', 'sP') THEN 'SP' ELSE coalesce(uf, '--') END AS uf
FROM {_CUSTOMERS_SQL}
"""

# DuckDB forms of the whole-value tax id and email shapes.
_CPF_RE = "'^[0-9]{3}\\.[0-9]{3}\\.[0-9]{3}-[0-9]{2}$'"
_EMAIL_RE = "'^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$'"


def malformed_records(clientes: DataFrame) -> DataFrame:
    """Customers whose non-NULL tax id or email has the wrong shape, flagging which."""
    people = distinct_customers(clientes, ["nome", "cpf", "email"])
    out = people.select(
        "id", "nome", "cpf", "email",
        cpf_malformed("cpf").alias("cpf_invalid"), email_malformed("email").alias("email_invalid"),
    )
    return out.where(F.col("cpf_invalid") | F.col("email_invalid"))


def invalid_records(spark: SparkSession, base: str) -> DataFrame:
    return malformed_records(load(spark, base, "clientes"))


INVALID_RECORDS_SQL = f"""
WITH f AS (SELECT id, nome, cpf, email,
                  coalesce(NOT regexp_full_match(cpf, {_CPF_RE}), false) AS cpf_invalid,
                  coalesce(NOT regexp_full_match(email, {_EMAIL_RE}), false) AS email_invalid
           FROM {_CUSTOMERS_SQL})
SELECT * FROM f WHERE cpf_invalid OR email_invalid
"""


def quality_by_state(clientes: DataFrame) -> DataFrame:
    """Per state: customers, and counts of missing and malformed tax ids and emails."""
    people = distinct_customers(clientes, ["uf", "cpf", "email"])

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return people.groupBy("uf").agg(
        F.count(F.lit(1)).alias("customers"),
        count_if(F.col("cpf").isNull()).alias("cpf_missing"),
        count_if(cpf_malformed("cpf")).alias("cpf_invalid"),
        count_if(F.col("email").isNull()).alias("email_missing"),
        count_if(email_malformed("email")).alias("email_invalid"),
    )


def invalid_records_by_state(spark: SparkSession, base: str) -> DataFrame:
    return quality_by_state(load(spark, base, "clientes"))


INVALID_RECORDS_BY_STATE_SQL = f"""
SELECT uf, count(*) AS customers,
       count(*) FILTER (WHERE cpf IS NULL) AS cpf_missing,
       count(*) FILTER (WHERE NOT regexp_full_match(cpf, {_CPF_RE})) AS cpf_invalid,
       count(*) FILTER (WHERE email IS NULL) AS email_missing,
       count(*) FILTER (WHERE NOT regexp_full_match(email, {_EMAIL_RE})) AS email_invalid
FROM {_CUSTOMERS_SQL} GROUP BY uf
"""


def encrypted_customers(clientes: DataFrame, key: bytes) -> DataFrame:
    """Customers with tax id and email replaced by AES-GCM tokens under ``key``; NULL stays NULL."""
    people = distinct_customers(clientes, ["nome", "cpf", "email"])
    return people.select(
        "id", "nome", encrypt_token("cpf", key).alias("cpf_token"), encrypt_token("email", key).alias("email_token")
    )


def decrypted_customers(tokens: DataFrame, key: bytes) -> DataFrame:
    """Tax id and email restored from their tokens; a token that fails under ``key`` gives NULL."""
    return tokens.select("id", decrypt_token("cpf_token", key).alias("cpf"), decrypt_token("email_token", key).alias("email"))


def encrypt_personal_data(spark: SparkSession, base: str, key: bytes) -> DataFrame:
    return encrypted_customers(load(spark, base, "clientes"), key)


def decrypt_personal_data(spark: SparkSession, base: str, key: bytes) -> DataFrame:
    return decrypted_customers(encrypted_customers(load(spark, base, "clientes"), key), key)


def scored_customers(clientes: DataFrame, load_model=None) -> DataFrame:
    """Score every customer with a model loaded once per task, over an internal feature.

    The feature is ``(id mod 100) / 100``; the default model is ``0.85 x + 0.1``.
    """
    people = distinct_customers(clientes, [])
    people = people.withColumn("feature_score_interno", (F.col("id") % 100) / F.lit(100.0))
    return score_batches(people, "feature_score_interno", load_model or linear_model(), "score")


def batch_score(spark: SparkSession, base: str) -> DataFrame:
    return scored_customers(load(spark, base, "clientes"))


BATCH_SCORE_SQL = """
SELECT DISTINCT id, (id % 100) / 100.0 AS feature_score_interno, 0.85 * ((id % 100) / 100.0) + 0.1 AS score
FROM clientes
"""


def preferred_flags(clientes: DataFrame, word: str = "Sampaio") -> DataFrame:
    """Flag customers whose name contains ``word`` with a user's own row function (1, 0, NULL)."""
    people = distinct_customers(clientes, ["nome"])
    out = apply_row_function(people, contains_word(word), ["nome"], "cliente_preferencial", IntegerType())
    return out.select("id", "nome", "cliente_preferencial")


def name_flag_function(spark: SparkSession, base: str) -> DataFrame:
    return preferred_flags(load(spark, base, "clientes"))


NAME_FLAG_FUNCTION_SQL = f"""
SELECT id, nome, CASE WHEN nome IS NULL THEN NULL WHEN contains(nome, 'Sampaio') THEN 1 ELSE 0 END AS cliente_preferencial
FROM {_CUSTOMERS_SQL}
"""


def masked_sales(clientes: DataFrame, pedidos: DataFrame, uf: str = "RJ") -> DataFrame:
    """One state's orders joined to their customers, with the email replaced by its SHA-256 digest.

    Adaptive execution splits the join where one customer has a large part of the orders.
    """
    orders = with_total(distinct_orders(pedidos.where(F.col("uf") == uf), ["produto", "id_cliente", "valor_unitario", "quantidade"]), "valor_total")
    people = distinct_customers(clientes, ["nome", "email"]).withColumnRenamed("id", "id_cliente")
    joined = orders.join(people, "id_cliente")
    return joined.select("id_pedido", "nome", "produto", "valor_total", sha256_hex("email").alias("email_hash"))


def masked_sales_export(spark: SparkSession, base: str) -> DataFrame:
    return masked_sales(load(spark, base, "clientes"), load(spark, base, "pedidos"))


MASKED_SALES_EXPORT_SQL = """
SELECT o.id_pedido, c.nome, o.produto, CAST(o.valor_unitario * o.quantidade AS DECIMAL(38,2)) AS valor_total,
       sha256(c.email) AS email_hash
FROM (SELECT DISTINCT * FROM pedidos WHERE uf = 'RJ') o JOIN (SELECT DISTINCT * FROM clientes) c ON o.id_cliente = c.id
"""


def greetings_vectorised(clientes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """The customer greeting built by a vectorised (pandas) function of name and birth date.

    Gives the same text as :func:`greetings`, which uses native expressions; this form is for
    teams whose greeting rules live in Python.
    """
    people = distinct_customers(clientes, ["nome", "data_nasc"])
    out = apply_vectorised(people, greeting_function(as_of), ["nome", "data_nasc"], "saudacao", StringType())
    return out.select("id", "nome", "saudacao")


def customer_greeting_vectorised(spark: SparkSession, base: str) -> DataFrame:
    return greetings_vectorised(load(spark, base, "clientes"))


CUSTOMER_GREETING_VECTORISED_SQL = f"""
SELECT id, nome, 'Olá, ' || nome || '! Você tem ' || CAST({_AGE_YEARS_SQL} AS VARCHAR) || ' anos.' AS saudacao
FROM {_CUSTOMERS_SQL}
"""


def customer_summary(clientes: DataFrame, pedidos: DataFrame) -> DataFrame:
    """Every registered customer with their number of orders and revenue, 0 for customers
    who never bought. Orders reduce to one row per customer first (partial aggregation, so a
    customer with a tenth of all orders costs nothing extra), then a right join keeps every
    customer of the register."""
    orders = with_total(distinct_orders(pedidos, ["id_cliente", "valor_unitario", "quantidade"]))
    per_customer = orders.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_r")
    )
    people = distinct_customers(clientes, ["nome", "uf"])
    joined = per_customer.join(people, per_customer["id_cliente"] == people["id"], "right")
    return joined.select(
        "id", "nome", "uf",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("pedidos"),
        F.coalesce(F.col("_r"), F.lit(0)).cast(MONEY).alias("receita"),
    )


def customer_order_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_summary(load(spark, base, "clientes"), load(spark, base, "pedidos"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT id_cliente, count(*) AS n, sum(CAST(valor_unitario * quantidade AS DECIMAL(38,2))) AS r
           FROM (SELECT DISTINCT * FROM pedidos) WHERE id_cliente IS NOT NULL GROUP BY id_cliente)
SELECT c.id, c.nome, c.uf, CAST(coalesce(o.n, 0) AS BIGINT) AS pedidos, CAST(coalesce(o.r, 0) AS DECIMAL(38,2)) AS receita
FROM o RIGHT JOIN {_CUSTOMERS_SQL} c ON o.id_cliente = c.id
"""
