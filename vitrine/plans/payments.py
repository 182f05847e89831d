"""Payment reports: fraud views, method counts, reconciliation, status labels, arrears and VIP classes.

Payments promise that rows equal in (id_pedido, data_processamento) are copies. Payment
events are reduced to one row per order by partial aggregation before they meet orders,
so instalments never multiply order rows in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.dates import month_text, utc_date
from vitrine.functions.money import MONEY
from vitrine.operators.dedup import distinct_by_key, distinct_within
from vitrine.operators.joins import join_per_key
from vitrine.plans._common import distinct_customers, distinct_orders, with_total
from vitrine.sources.tables import load

PAYMENT_KEY = ["id_pedido", "data_processamento"]
PAYMENT_COLUMNS = ["id_pedido", "forma_pagamento", "valor_pagamento", "status", "data_processamento", "avaliacao_fraude"]
_PAYMENTS_SQL = "(SELECT DISTINCT * FROM pagamentos)"
_TOTAL_SQL = "CAST(valor_unitario * quantidade AS DECIMAL(38,2))"


def distinct_payments(pagamentos: DataFrame, columns=PAYMENT_COLUMNS) -> DataFrame:
    return distinct_by_key(pagamentos, PAYMENT_KEY, [c for c in columns if c not in PAYMENT_KEY])


def paid_per_order(pagamentos: DataFrame) -> DataFrame:
    """Per order with payments: amount paid (any status), any confirmed, any fraud flag.

    Copies are removed inside the partitioning on the order id that the aggregate reuses.
    """
    pays = pagamentos.select(
        "id_pedido", "data_processamento", "valor_pagamento", "status",
        F.col("avaliacao_fraude.fraude").alias("_fraude"),
    )
    pays = distinct_within(pays, ["id_pedido"], ["data_processamento"])
    return pays.groupBy("id_pedido").agg(
        F.sum("valor_pagamento").cast(MONEY).alias("valor_pago"),
        F.max("status").alias("_any_ok"),
        F.max("_fraude").alias("_any_fraud"),
        F.lit(True).alias("_has_payment"),
    )


def high_risk(pagamentos: DataFrame) -> DataFrame:
    """Failed payments marked as fraud; NULL status, flag or struct is not high risk."""
    risky = pagamentos.where((F.col("status") == F.lit(False)) & (F.col("avaliacao_fraude.fraude") == F.lit(True)))
    risky = distinct_payments(risky)
    return risky.select(
        "id_pedido", "data_processamento", "forma_pagamento", "valor_pagamento", F.col("avaliacao_fraude.score").alias("score")
    )


def high_risk_orders(spark: SparkSession, base: str) -> DataFrame:
    return high_risk(load(spark, base, "pagamentos"))


HIGH_RISK_ORDERS_SQL = f"""
SELECT id_pedido, data_processamento, forma_pagamento, valor_pagamento, avaliacao_fraude.score AS score
FROM {_PAYMENTS_SQL} WHERE status = false AND avaliacao_fraude.fraude = true
"""


def fraud_rates(pagamentos: DataFrame) -> DataFrame:
    """Per payment method: payments, assessed, flagged as fraud, fraud rate and mean score."""
    pays = distinct_payments(pagamentos)
    fraude = F.col("avaliacao_fraude.fraude")
    agg = pays.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.count(fraude).alias("avaliados"),
        F.count(F.when(fraude, F.lit(1))).alias("fraudes"),
        F.avg("avaliacao_fraude.score").alias("score_medio"),
    )
    rate = F.when(F.col("avaliados") > 0, F.col("fraudes") / F.col("avaliados"))
    return agg.select("forma_pagamento", "pagamentos", "avaliados", "fraudes", rate.alias("taxa_fraude"), "score_medio")


def fraud_rate_by_method(spark: SparkSession, base: str) -> DataFrame:
    return fraud_rates(load(spark, base, "pagamentos"))


FRAUD_RATE_BY_METHOD_SQL = f"""
WITH a AS (SELECT forma_pagamento, count(*) AS pagamentos, count(avaliacao_fraude.fraude) AS avaliados,
                  count(*) FILTER (WHERE avaliacao_fraude.fraude) AS fraudes, avg(avaliacao_fraude.score) AS score_medio
           FROM {_PAYMENTS_SQL} GROUP BY forma_pagamento)
SELECT forma_pagamento, pagamentos, avaliados, fraudes,
       CASE WHEN avaliados > 0 THEN fraudes / avaliados END AS taxa_fraude, score_medio FROM a
"""


def method_status_counts(pagamentos: DataFrame) -> DataFrame:
    """Number of distinct payments per (method, status) pair, NULL a value of its own."""
    pays = distinct_payments(pagamentos, ["id_pedido", "data_processamento", "forma_pagamento", "status"])
    return pays.groupBy("forma_pagamento", "status").agg(F.count(F.lit(1)).alias("quantidade"))


def payment_method_counts(spark: SparkSession, base: str) -> DataFrame:
    return method_status_counts(load(spark, base, "pagamentos"))


PAYMENT_METHOD_COUNTS_SQL = f"""
SELECT forma_pagamento, status, count(*) AS quantidade FROM {_PAYMENTS_SQL} GROUP BY forma_pagamento, status
"""


def reconciliation(pedidos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Orders and payments matched both ways by id, with amounts and a settlement label."""
    orders = with_total(distinct_orders(pedidos, ["valor_unitario", "quantidade"]), "valor_total")
    orders = orders.select("id_pedido", "valor_total", F.lit(True).alias("_o"))
    paid = paid_per_order(pagamentos).select("id_pedido", "valor_pago", F.lit(True).alias("_p"))
    both = orders.join(paid, "id_pedido", "full")
    in_o = F.coalesce(F.col("_o"), F.lit(False))
    in_p = F.coalesce(F.col("_p"), F.lit(False))
    diff = F.col("valor_total") - F.col("valor_pago")
    label = (
        F.when(~in_p, "sem_pagamento")
        .when(~in_o, "sem_pedido")
        .when(F.col("valor_total").isNull(), F.lit(None))
        .when(F.abs(diff) <= F.lit(0.01), "quitado")
        .when(F.col("valor_pago") < F.col("valor_total"), "parcial")
        .otherwise("excedente")
    )
    return both.select(
        "id_pedido", in_o.alias("em_pedidos"), in_p.alias("em_pagamentos"), "valor_total", "valor_pago", label.alias("situacao")
    )


def reconcile_orders_payments(spark: SparkSession, base: str) -> DataFrame:
    return reconciliation(load(spark, base, "pedidos"), load(spark, base, "pagamentos"))


RECONCILE_ORDERS_PAYMENTS_SQL = f"""
WITH o AS (SELECT id_pedido, {_TOTAL_SQL} AS valor_total FROM (SELECT DISTINCT * FROM pedidos)),
p AS (SELECT id_pedido, CAST(sum(valor_pagamento) AS DECIMAL(38,2)) AS valor_pago FROM {_PAYMENTS_SQL} GROUP BY id_pedido)
SELECT coalesce(o.id_pedido, p.id_pedido) AS id_pedido, o.id_pedido IS NOT NULL AS em_pedidos,
       p.id_pedido IS NOT NULL AS em_pagamentos, o.valor_total, p.valor_pago,
       CASE WHEN p.id_pedido IS NULL THEN 'sem_pagamento' WHEN o.id_pedido IS NULL THEN 'sem_pedido'
            WHEN o.valor_total IS NULL THEN NULL
            WHEN abs(o.valor_total - p.valor_pago) <= 0.01 THEN 'quitado'
            WHEN p.valor_pago < o.valor_total THEN 'parcial' ELSE 'excedente' END AS situacao
FROM o FULL JOIN p ON o.id_pedido = p.id_pedido
"""

CONFIRMED = "Venda Confirmada"


def status_report(clientes: DataFrame, pedidos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Each order labelled confirmed, fraud, pending or declined, with the customer's confirmed spend.

    Payments reduce to one row per order first. Customer attributes and the customer's
    confirmed spend (an aggregate, not a window over each customer's orders) are joined by
    customer; adaptive execution splits these joins where one customer has many orders.
    """
    orders = with_total(distinct_orders(pedidos, ["id_cliente", "produto", "valor_unitario", "quantidade"]), "valor_total")
    pays = paid_per_order(pagamentos).select("id_pedido", "_any_ok", "_any_fraud", "_has_payment")
    status = (
        F.when(F.col("_any_ok"), CONFIRMED)
        .when(F.col("_any_fraud"), "Fraude Detectada")
        .when(F.col("_has_payment").isNull(), "Pagamento Pendente")
        .otherwise("Pagamento Recusado")
    )
    labelled = orders.join(pays, "id_pedido", "left").withColumn("status_final", status)
    people = distinct_customers(clientes, ["nome", "uf"]).withColumnRenamed("id", "id_cliente")
    confirmed = F.when(F.col("status_final") == CONFIRMED, F.col("valor_total"))
    spend = labelled.where(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(F.sum(confirmed).alias("_spend"))
    joined = join_per_key(labelled, people.join(spend, "id_cliente"), "id_cliente")
    joined = joined.withColumn("total_gasto_cliente", F.coalesce(F.col("_spend"), F.lit(0)).cast(MONEY))
    return joined.select(
        "id_pedido", "nome", "uf", "produto", "status_final", "total_gasto_cliente"
    )


def payment_status_report(spark: SparkSession, base: str) -> DataFrame:
    return status_report(load(spark, base, "clientes"), load(spark, base, "pedidos"), load(spark, base, "pagamentos"))


PAYMENT_STATUS_REPORT_SQL = f"""
WITH p AS (SELECT id_pedido, bool_or(status) AS ok, bool_or(avaliacao_fraude.fraude) AS fraud
           FROM {_PAYMENTS_SQL} GROUP BY id_pedido),
o AS (SELECT o.id_pedido, o.id_cliente, o.produto, {_TOTAL_SQL} AS valor_total, c.nome, c.uf,
             CASE WHEN p.ok THEN 'Venda Confirmada' WHEN p.fraud THEN 'Fraude Detectada'
                  WHEN p.id_pedido IS NULL THEN 'Pagamento Pendente' ELSE 'Pagamento Recusado' END AS status_final
      FROM (SELECT DISTINCT * FROM pedidos) o JOIN (SELECT DISTINCT * FROM clientes) c ON o.id_cliente = c.id
      LEFT JOIN p ON o.id_pedido = p.id_pedido)
SELECT id_pedido, nome, uf, produto, status_final,
       CAST(coalesce(sum(valor_total) FILTER (WHERE status_final = 'Venda Confirmada') OVER (PARTITION BY id_cliente), 0)
            AS DECIMAL(38,2)) AS total_gasto_cliente
FROM o
"""


def arrears_classes(clientes: DataFrame, pedidos: DataFrame, pagamentos: DataFrame, vip_above: float = 2000) -> DataFrame:
    """Per customer with orders: bought, owed, arrears status and VIP class.

    Payments are summed per order before the join (any status), so instalments never
    duplicate orders; an order is in arrears when its balance exceeds 0.01.
    """
    orders = with_total(distinct_orders(pedidos, ["id_cliente", "valor_unitario", "quantidade"]), "valor_total")
    paid = paid_per_order(pagamentos).select("id_pedido", "valor_pago")
    orders = orders.join(paid, "id_pedido", "left")
    orders = orders.withColumn("_saldo", F.col("valor_total") - F.coalesce(F.col("valor_pago"), F.lit(0)))
    per_customer = orders.groupBy("id_cliente").agg(
        F.round(F.coalesce(F.sum("valor_total"), F.lit(0)), 2).cast(MONEY).alias("total_comprado"),
        F.round(F.coalesce(F.sum("_saldo"), F.lit(0)), 2).cast(MONEY).alias("total_devido"),
        F.max(F.col("_saldo") > F.lit(0.01)).alias("_late"),
    )
    people = distinct_customers(clientes, ["nome"])
    joined = per_customer.join(people, per_customer["id_cliente"] == people["id"])
    late = F.coalesce(F.col("_late"), F.lit(False))
    status = F.when(late, "INADIMPLENTE").otherwise("EM DIA")
    klass = F.when(~late & (F.col("total_comprado") > F.lit(vip_above)), "VIP").otherwise("STANDARD")
    return joined.select(
        "id_cliente", "nome", "total_comprado", "total_devido", status.alias("status_pagamento"), klass.alias("classe_cliente")
    )


def arrears_vip_report(spark: SparkSession, base: str) -> DataFrame:
    return arrears_classes(load(spark, base, "clientes"), load(spark, base, "pedidos"), load(spark, base, "pagamentos"))


ARREARS_VIP_REPORT_SQL = f"""
WITH p AS (SELECT id_pedido, sum(valor_pagamento) AS pago FROM {_PAYMENTS_SQL} GROUP BY id_pedido),
o AS (SELECT o.id_cliente, {_TOTAL_SQL} AS valor_total, {_TOTAL_SQL} - coalesce(p.pago, 0) AS saldo
      FROM (SELECT DISTINCT * FROM pedidos) o LEFT JOIN p ON o.id_pedido = p.id_pedido),
c AS (SELECT id_cliente, CAST(round(coalesce(sum(valor_total), 0), 2) AS DECIMAL(38,2)) AS total_comprado,
             CAST(round(coalesce(sum(saldo), 0), 2) AS DECIMAL(38,2)) AS total_devido,
             coalesce(bool_or(saldo > 0.01), false) AS late
      FROM o GROUP BY id_cliente)
SELECT c.id_cliente, k.nome, c.total_comprado, c.total_devido,
       CASE WHEN late THEN 'INADIMPLENTE' ELSE 'EM DIA' END AS status_pagamento,
       CASE WHEN NOT late AND total_comprado > 2000 THEN 'VIP' ELSE 'STANDARD' END AS classe_cliente
FROM c JOIN (SELECT DISTINCT id, nome FROM clientes) k ON c.id_cliente = k.id
"""


def payment_delays(pedidos: DataFrame, pagamentos: DataFrame) -> DataFrame:
    """Per payment method: payments of known orders and the days from order to processing
    (UTC dates): mean, smallest and largest. Instalments count as payments of their own."""
    pays = distinct_payments(pagamentos, ["id_pedido", "data_processamento", "forma_pagamento"])
    orders = distinct_orders(pedidos, ["data_criacao"]).where(F.col("data_criacao").isNotNull())
    orders = orders.select("id_pedido", utc_date("data_criacao").alias("_ordered"))
    joined = pays.join(orders, "id_pedido").withColumn(
        "_days", F.datediff(utc_date("data_processamento"), F.col("_ordered"))
    )
    return joined.groupBy("forma_pagamento").agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.avg("_days").alias("dias_medio"),
        F.min("_days").alias("dias_min"),
        F.max("_days").alias("dias_max"),
    )


def payment_delay_by_method(spark: SparkSession, base: str) -> DataFrame:
    return payment_delays(load(spark, base, "pedidos"), load(spark, base, "pagamentos"))


PAYMENT_DELAY_BY_METHOD_SQL = f"""
WITH d AS (
  SELECT p.forma_pagamento,
         CAST(CAST(timezone('UTC', p.data_processamento) AS DATE) - CAST(timezone('UTC', o.data_criacao) AS DATE) AS INTEGER) AS dias
  FROM {_PAYMENTS_SQL} p JOIN (SELECT DISTINCT id_pedido, data_criacao FROM pedidos WHERE data_criacao IS NOT NULL) o
    ON p.id_pedido = o.id_pedido)
SELECT forma_pagamento, count(*) AS pagamentos, avg(dias) AS dias_medio, min(dias) AS dias_min, max(dias) AS dias_max
FROM d GROUP BY forma_pagamento
"""


def fraud_score_bands(pagamentos: DataFrame) -> DataFrame:
    """Distinct payments per method and fraud-score tenth (0 for [0, 0.1) ... 9 for [0.9, 1]),
    with how many the check flagged as fraud. A NULL score (or fraud check) is its own band."""
    pays = distinct_payments(pagamentos)
    score = F.col("avaliacao_fraude.score")
    band = F.when(score.isNotNull(), F.least(F.floor(score * 10), F.lit(9)).cast("int"))
    return pays.groupBy("forma_pagamento", band.alias("faixa_score")).agg(
        F.count(F.lit(1)).alias("pagamentos"),
        F.count(F.when(F.col("avaliacao_fraude.fraude"), F.lit(1))).alias("fraudes"),
    )


def fraud_score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return fraud_score_bands(load(spark, base, "pagamentos"))


FRAUD_SCORE_HISTOGRAM_SQL = f"""
SELECT forma_pagamento,
       CASE WHEN avaliacao_fraude.score IS NOT NULL THEN CAST(least(floor(avaliacao_fraude.score * 10), 9) AS INTEGER) END AS faixa_score,
       count(*) AS pagamentos, count(*) FILTER (WHERE avaliacao_fraude.fraude) AS fraudes
FROM {_PAYMENTS_SQL} GROUP BY ALL
"""


def instalments(pagamentos: DataFrame) -> DataFrame:
    """Orders paid in two or more distinct payment events: how many, the first and last
    processing times, and the mean days between consecutive instalments (UTC dates).

    The mean of consecutive gaps telescopes to (last date - first date) / (instalments - 1),
    so one partial aggregate per order does it, with no window over an order's payments.
    """
    pays = distinct_payments(pagamentos, ["id_pedido", "data_processamento"])
    per_order = pays.groupBy("id_pedido").agg(
        F.count(F.lit(1)).alias("parcelas"),
        F.min("data_processamento").alias("primeira"),
        F.max("data_processamento").alias("ultima"),
    ).where(F.col("parcelas") >= 2)
    gap = F.datediff(utc_date("ultima"), utc_date("primeira")) / (F.col("parcelas") - 1)
    return per_order.select("id_pedido", "parcelas", "primeira", "ultima", gap.cast("double").alias("dias_entre_parcelas"))


def instalment_schedule(spark: SparkSession, base: str) -> DataFrame:
    return instalments(load(spark, base, "pagamentos"))


INSTALMENT_SCHEDULE_SQL = f"""
SELECT id_pedido, count(*) AS parcelas, min(data_processamento) AS primeira, max(data_processamento) AS ultima,
       CAST(CAST(timezone('UTC', max(data_processamento)) AS DATE) - CAST(timezone('UTC', min(data_processamento)) AS DATE) AS DOUBLE)
         / (count(*) - 1) AS dias_entre_parcelas
FROM {_PAYMENTS_SQL} GROUP BY id_pedido HAVING count(*) >= 2
"""


def late_by_method(pedidos: DataFrame, pagamentos: DataFrame, days: int = 30) -> DataFrame:
    """Per payment method and processing month (UTC): payments, those of orders without a known
    date, those processed more than ``days`` days after their order, and the longest such delay."""
    pays = distinct_payments(pagamentos, ["id_pedido", "data_processamento", "forma_pagamento"])
    orders = distinct_orders(pedidos, ["data_criacao"]).select("id_pedido", utc_date("data_criacao").alias("_ordered"))
    processed = utc_date("data_processamento")
    delay = F.datediff(processed, F.col("_ordered"))
    joined = pays.join(orders, "id_pedido", "left").select("forma_pagamento", month_text(processed).alias("mes"), delay.alias("_days"))
    late = F.when(F.col("_days") > days, F.col("_days"))
    groups = joined.groupBy("forma_pagamento", "mes").agg(
        F.count(F.lit(1)).alias("pagamentos"),
        (F.count(F.lit(1)) - F.count("_days")).alias("sem_data"),
        F.count(late).alias("atrasados"),
        F.max(late).alias("maior_atraso"),
    )
    share = F.try_divide(F.col("atrasados").cast("double"), F.col("pagamentos") - F.col("sem_data"))
    return groups.select("forma_pagamento", "mes", "pagamentos", "sem_data", "atrasados", share.alias("taxa_atraso"), "maior_atraso")


def late_payments(spark: SparkSession, base: str) -> DataFrame:
    return late_by_method(load(spark, base, "pedidos"), load(spark, base, "pagamentos"))


LATE_PAYMENTS_SQL = f"""
WITH x AS (SELECT p.forma_pagamento, CAST(timezone('UTC', p.data_processamento) AS DATE) AS d,
                  CAST(timezone('UTC', p.data_processamento) AS DATE) - CAST(timezone('UTC', o.data_criacao) AS DATE) AS days
           FROM {_PAYMENTS_SQL} p LEFT JOIN (SELECT DISTINCT id_pedido, data_criacao FROM pedidos) o ON p.id_pedido = o.id_pedido)
SELECT forma_pagamento, strftime(d, '%Y-%m') AS mes, count(*) AS pagamentos, count(*) - count(days) AS sem_data,
       count(*) FILTER (WHERE days > 30) AS atrasados,
       CASE WHEN count(days) > 0 THEN count(*) FILTER (WHERE days > 30) / count(days) END AS taxa_atraso,
       CAST(max(days) FILTER (WHERE days > 30) AS INT) AS maior_atraso
FROM x GROUP BY ALL
"""
