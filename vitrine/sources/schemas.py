"""Declared schemas of the shop's source files, so readers never infer types.

Inference costs an extra pass over the data and guesses: JSON objects become structs
rather than maps, and text dates stay strings.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_12_2 = DecimalType(12, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = _s(
    ("id", LongType()), ("nome", StringType()), ("data_nasc", DateType()), ("cpf", StringType()),
    ("email", StringType()), ("cidade", StringType()), ("uf", StringType()),
)

ORDERS = _s(
    ("id_pedido", StringType()), ("produto", StringType()), ("valor_unitario", MONEY_12_2),
    ("quantidade", IntegerType()), ("data_criacao", TimestampType()), ("uf", StringType()),
    ("id_cliente", LongType()),
)

FRAUD_CHECK = _s(("fraude", BooleanType()), ("score", DoubleType()))

PAYMENTS = _s(
    ("id_pedido", StringType()), ("forma_pagamento", StringType()), ("valor_pagamento", MONEY_12_2),
    ("status", BooleanType()), ("data_processamento", TimestampType()), ("avaliacao_fraude", FRAUD_CHECK),
)

PROFILES = _s(
    ("id", LongType()), ("nome", StringType()), ("data_nasc", StringType()), ("cpf", StringType()),
    ("email", StringType()), ("interesses", ArrayType(StringType())),
    ("carteira_investimentos", MapType(StringType(), DoubleType())),
)

BENEFITS = _s(
    ("mes_competencia", IntegerType()), ("mes_referencia", IntegerType()), ("uf", StringType()),
    ("codigo_municipio_siafi", StringType()), ("nome_municipio", StringType()),
    ("cpf_favorecido", StringType()), ("nis_favorecido", StringType()), ("nome_favorecido", StringType()),
    ("valor_parcela", StringType()),
)

ADDRESS = _s(*[(n, StringType()) for n in ("nome_pessoa", "rua", "complemento", "bairro", "cidade", "uf", "cep")])

ITEM = _s(
    ("nome", StringType()), ("departamento", StringType()), ("quantidade", IntegerType()),
    ("valor_unitario", MONEY_12_2), ("caracteristicas", ArrayType(MapType(StringType(), StringType()))),
)

ORDER_DOCUMENTS = _s(
    ("id_pedido", LongType()), ("data_criacao", DateType()), ("nome_comprador", StringType()),
    ("cpf_comprador", StringType()), ("itens", ArrayType(ITEM)), ("endereco_entrega", ADDRESS),
    ("endereco_cobranca", ADDRESS),
    ("pagamento", _s(("tipo", StringType()), ("data_pagamento", DateType()), ("situacao", StringType()))),
    ("analise_fraude", _s(("probabilidade_fraude", DoubleType()), ("data_analise", DateType()))),
    ("entrega", _s(("status", StringType()), ("data_prevista_entrega", DateType()), ("data_conclusao_entrega", DateType()))),
)

EVENTS = _s(
    ("event_id", LongType()), ("ts", TimestampType()), ("user_id", LongType()), ("event_type", StringType()),
    ("value", DoubleType()), ("props", StringType()),
)

# Delivery orders as conformed by position: names and types the source columns take in order.
DELIVERY_ORDERS_CONFORMED = _s(
    ("order_id", LongType()), ("customer_id", LongType()), ("customer_state", StringType()),
    ("order_date", StringType()), ("status", StringType()),
)
