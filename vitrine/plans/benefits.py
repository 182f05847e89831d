"""Public benefit register reports: screening lists, town totals and month stacking.

The register has no key: every row is a payment, repeats included. Amounts arrive as
Brazilian-format text and are parsed natively (see ``vitrine.functions.money``).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.money import BENEFIT_AMOUNT, MONEY, is_readable_br_amount, parse_br_amount
from vitrine.functions.text import first_token, last_token
from vitrine.operators.reshape import stack_labelled
from vitrine.plans.order_reports import REGIONS
from vitrine.sources.tables import load

BENEFIT_COLUMNS = [
    "mes_competencia", "mes_referencia", "uf", "codigo_municipio_siafi", "nome_municipio",
    "cpf_favorecido", "nis_favorecido", "nome_favorecido", "valor_parcela",
]
# DuckDB form of the amount parsing rule, for amounts of any size.
_AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(replace(replace(valor_parcela, '.', ''), ',', '.'), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN TRY_CAST(replace(replace(valor_parcela, '.', ''), ',', '.') AS DECIMAL(38,2)) END"
)


def listing(
    beneficios: DataFrame,
    above: Decimal | None = None,
    below: Decimal | None = None,
    states: Sequence[str] | None = None,
    town: str | None = None,
    has_tax_id: bool | None = None,
    first_name: str | None = None,
    last_name: str | None = None,
) -> DataFrame:
    """Payments that meet every given criterion, with ``valor_parcela`` as an exact amount.

    A criterion left out excludes nothing. An unreadable amount is NULL and meets neither
    ``above`` nor ``below``.
    """
    amount = parse_br_amount("valor_parcela", MONEY)
    criteria = [
        (states, lambda: F.col("uf").isin(list(states))),
        (town, lambda: F.col("nome_municipio") == town),
        (has_tax_id, lambda: F.col("cpf_favorecido").isNotNull() == F.lit(has_tax_id)),
        (first_name, lambda: first_token("nome_favorecido") == first_name),
        (last_name, lambda: last_token("nome_favorecido") == last_name),
        (above, lambda: amount > F.lit(above)),
        (below, lambda: amount < F.lit(below)),
    ]
    for given, condition in criteria:
        if given is not None:
            beneficios = beneficios.where(condition())
    return beneficios.withColumn("valor_parcela", amount).select(*BENEFIT_COLUMNS)


def labelled_listings(beneficios: DataFrame, listings: dict[str, dict]) -> DataFrame:
    """Several listings in one table, each row under the name of its listing in ``listagem``."""
    parts = [listing(beneficios, **criteria).select(F.lit(name).alias("listagem"), "*") for name, criteria in listings.items()]
    return reduce(DataFrame.unionByName, parts)


BONITO = {"town": "BONITO", "states": ["BA"]}
LISTINGS = {
    "acima_1000": {"above": Decimal("1000.00")},
    "acima_2000": {"above": Decimal("2000.00")},
    "bonito": BONITO,
    "bonito_acima_2000": BONITO | {"above": Decimal("2000.00")},
}


def benefit_listings(spark: SparkSession, base: str) -> DataFrame:
    return labelled_listings(load(spark, base, "beneficios"), LISTINGS)


BENEFIT_LISTINGS_SQL = f"""
WITH b AS (SELECT * REPLACE ({_AMOUNT_SQL} AS valor_parcela) FROM beneficios)
SELECT 'acima_1000' AS listagem, * FROM b WHERE valor_parcela > 1000
UNION ALL SELECT 'acima_2000', * FROM b WHERE valor_parcela > 2000
UNION ALL SELECT 'bonito', * FROM b WHERE nome_municipio = 'BONITO' AND uf = 'BA'
UNION ALL SELECT 'bonito_acima_2000', * FROM b WHERE nome_municipio = 'BONITO' AND uf = 'BA' AND valor_parcela > 2000
"""


def _as_benefit_amount(rows: DataFrame) -> DataFrame:
    """Amounts known to be small, in the register's own type."""
    return rows.withColumn("valor_parcela", F.col("valor_parcela").cast(BENEFIT_AMOUNT))


def screening(
    beneficios: DataFrame,
    states: Sequence[str] = tuple(REGIONS["Norte"]),
    below: Decimal = Decimal("1000.00"),
    first_name: str = "RENAN",
    last_name: str = "SAMPAIO",
) -> DataFrame:
    """Payments in ``states`` below an amount, with a tax id, to a beneficiary with the given first and last name."""
    return _as_benefit_amount(
        listing(beneficios, below=below, states=states, has_tax_id=True, first_name=first_name, last_name=last_name)
    )


def benefit_screening(spark: SparkSession, base: str) -> DataFrame:
    return screening(load(spark, base, "beneficios"))


BENEFIT_SCREENING_SQL = f"""
SELECT mes_competencia, mes_referencia, uf, codigo_municipio_siafi, nome_municipio, cpf_favorecido,
       nis_favorecido, nome_favorecido, {_AMOUNT_SQL} AS valor_parcela
FROM beneficios
WHERE uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') AND cpf_favorecido IS NOT NULL
  AND regexp_extract(nome_favorecido, '^\\s*(\\S+)', 1) = 'RENAN'
  AND regexp_extract(nome_favorecido, '(\\S+)\\s*$', 1) = 'SAMPAIO'
  AND {_AMOUNT_SQL} < 1000.00
"""


def town_missing_tax_id(beneficios: DataFrame, town: str = "BONITO", uf: str = "BA", below: Decimal = Decimal("2000.00")) -> DataFrame:
    """Payments in one town below an amount whose beneficiary tax id is missing."""
    return _as_benefit_amount(listing(beneficios, below=below, states=[uf], town=town, has_tax_id=False))


def benefits_town_missing_cpf(spark: SparkSession, base: str) -> DataFrame:
    return town_missing_tax_id(load(spark, base, "beneficios"))


BENEFITS_TOWN_MISSING_CPF_SQL = f"""
SELECT mes_competencia, mes_referencia, uf, codigo_municipio_siafi, nome_municipio, cpf_favorecido,
       nis_favorecido, nome_favorecido, {_AMOUNT_SQL} AS valor_parcela
FROM beneficios
WHERE nome_municipio = 'BONITO' AND uf = 'BA' AND cpf_favorecido IS NULL AND {_AMOUNT_SQL} < 2000.00
"""


def town_totals(beneficios: DataFrame) -> DataFrame:
    """Per month and town: payments, distinct beneficiaries, amount paid and unreadable amounts."""
    keys = ["mes_competencia", "uf", "codigo_municipio_siafi", "nome_municipio"]
    rows = beneficios.select(
        *keys, "nis_favorecido", parse_br_amount("valor_parcela", MONEY).alias("_v"),
        is_readable_br_amount("valor_parcela").alias("_ok"),
    )
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.count_distinct("nis_favorecido").alias("beneficiarios"),
        F.sum("_v").cast(MONEY).alias("total"),
        F.count(F.when(~F.col("_ok"), F.lit(1))).alias("ilegiveis"),
    )


def benefits_by_town(spark: SparkSession, base: str) -> DataFrame:
    return town_totals(load(spark, base, "beneficios"))


BENEFITS_BY_TOWN_SQL = f"""
SELECT mes_competencia, uf, codigo_municipio_siafi, nome_municipio, count(*) AS pagamentos,
       count(DISTINCT nis_favorecido) AS beneficiarios, CAST(sum({_AMOUNT_SQL}) AS DECIMAL(38,2)) AS total,
       count(*) FILTER (WHERE ({_AMOUNT_SQL}) IS NULL) AS ilegiveis
FROM beneficios GROUP BY mes_competencia, uf, codigo_municipio_siafi, nome_municipio
"""


def months_long(beneficios: DataFrame) -> DataFrame:
    """Two labelled rows per payment: its paid month (competencia) and reference month (referencia)."""
    return stack_labelled(
        beneficios,
        ["nis_favorecido", "codigo_municipio_siafi"],
        [("competencia", "mes_competencia"), ("referencia", "mes_referencia")],
        "tipo_mes",
        "mes",
    )


def benefit_months_long(spark: SparkSession, base: str) -> DataFrame:
    return months_long(load(spark, base, "beneficios"))


BENEFIT_MONTHS_LONG_SQL = """
SELECT nis_favorecido, codigo_municipio_siafi, 'competencia' AS tipo_mes, mes_competencia AS mes FROM beneficios
UNION ALL
SELECT nis_favorecido, codigo_municipio_siafi, 'referencia', mes_referencia FROM beneficios
"""
