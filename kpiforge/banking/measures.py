"""Report measures of the banking dashboard, as DataFrames.

A measure is an aggregate evaluated under the report's current grouping and slicers. Here a
slicer is a filter on the input (a semi join to a filtered dimension) and the grouping is a
``groupBy``. Ratios are unrounded fractions; a zero or missing denominator gives null, and a rate
with no hits is 0.0.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.banking.queries import (
    COMPLETED,
    DEPOSIT,
    REJECTED,
    YEAR_2024,
    active_balance_per_customer,
    active_holdings,
    in_period,
    monthly_deposits,
    product_balances,
)
from kpiforge.functions import month_start, ratio
from kpiforge.operators.relational import attach_scalars, running_total


def from_month_before(period: tuple[date, date]) -> tuple[date, date]:
    """The whole months that a comparison of each month of ``[start, end)`` with the one before reads."""
    start, end = period[0].replace(day=1), (period[1] - timedelta(days=1)).replace(day=28) + timedelta(days=4)
    return (start - timedelta(days=1)).replace(day=1), end.replace(day=1)


def month_spine(spark: SparkSession, period: tuple[date, date]) -> DataFrame:
    """One row per first-of-month date in ``[start, end)``; a generated calendar, not read from data."""
    start, end = period
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start.replace(day=1)), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 MONTH"))
        ).alias("mes")
    ).where(F.col("mes") == F.trunc("mes", "month"))


def total_amount(transacciones: DataFrame) -> DataFrame:
    """Sum of ``monto`` per calendar month, all types and statuses."""
    return transacciones.groupBy(month_start("fecha").alias("mes")).agg(
        F.sum("monto").cast("decimal(28,2)").alias("total_amount")
    )


TOTAL_AMOUNT_SQL = """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, CAST(sum(monto) AS DECIMAL(28,2)) AS total_amount
FROM transacciones GROUP BY 1
"""


def with_segment(facts: DataFrame, clientes: DataFrame) -> DataFrame:
    """Attach the customer's ``segmento`` (null for unknown customers); ``clientes`` is unique on its key."""
    return facts.join(clientes.select("cliente_id", "segmento"), "cliente_id", "left")


def active_balance(clientes: DataFrame, carteras: DataFrame) -> DataFrame:
    """Sum of balances of open holdings per customer segment."""
    per_customer = active_holdings(carteras).groupBy("cliente_id").agg(F.sum("saldo_actual").alias("_s"))
    return with_segment(per_customer, clientes).groupBy("segmento").agg(
        F.sum("_s").cast("decimal(28,2)").alias("active_balance")
    )


ACTIVE_BALANCE_SQL = """
SELECT c.segmento, CAST(sum(k.saldo_actual) AS DECIMAL(28,2)) AS active_balance
FROM carteras k LEFT JOIN clientes c ON c.cliente_id = k.cliente_id
WHERE k.fecha_cierre IS NULL GROUP BY c.segmento
"""


def avg_customer_balance(carteras: DataFrame) -> DataFrame:
    """Mean active balance over customers with an open holding (customers without one are skipped)."""
    return active_balance_per_customer(carteras).agg(
        F.avg("saldo_total").cast("double").alias("avg_customer_balance")
    )


AVG_CUSTOMER_BALANCE_SQL = """
SELECT CAST(avg(s) AS DOUBLE) AS avg_customer_balance
FROM (SELECT cliente_id, sum(saldo_actual) AS s FROM carteras WHERE fecha_cierre IS NULL GROUP BY cliente_id) x
"""


def deposited_amount(transacciones: DataFrame) -> DataFrame:
    """Deposits of any status per calendar month, months with deposits only."""
    return monthly_deposits(transacciones).select(
        "mes", F.col("deposited").cast("decimal(28,2)").alias("deposited_amount")
    )


DEPOSITED_AMOUNT_SQL = """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, CAST(sum(monto) AS DECIMAL(28,2)) AS deposited_amount
FROM transacciones WHERE tipo = 'Depósito' GROUP BY 1
"""


def deposits_prior_month(transacciones: DataFrame, period: tuple[date, date] = YEAR_2024) -> DataFrame:
    """For each month of ``period``, the deposits of the previous calendar month (even before the period)."""
    spine = month_spine(transacciones.sparkSession, period)
    deposits = monthly_deposits(transacciones, from_month_before(period)).select(F.col("mes").alias("_prev"), "deposited")
    return spine.join(deposits, F.add_months(spine["mes"], -1) == deposits["_prev"], "left").select(
        "mes", F.col("deposited").cast("decimal(28,2)").alias("prior_month_amount")
    )


DEPOSITS_PRIOR_MONTH_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS mes
               FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
dep AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(monto) AS amount
        FROM transacciones WHERE tipo = 'Depósito' GROUP BY 1)
SELECT s.mes, CAST(d.amount AS DECIMAL(28,2)) AS prior_month_amount
FROM spine s LEFT JOIN dep d ON d.mes = CAST(s.mes - INTERVAL 1 MONTH AS DATE)
"""


def calendar_growth(transacciones: DataFrame, period: tuple[date, date] = YEAR_2024) -> DataFrame:
    """Growth of deposits over the previous calendar month, for every month of ``period``.

    A month without deposits counts as 0 against its predecessor; a missing or zero predecessor
    gives null.
    """
    spine = month_spine(transacciones.sparkSession, period)
    deposits = monthly_deposits(transacciones, from_month_before(period))
    current = deposits.select(F.col("mes").alias("_cur"), F.col("deposited").alias("_c"))
    prior = deposits.select(F.col("mes").alias("_prev"), F.col("deposited").alias("_p"))
    joined = spine.join(current, spine["mes"] == current["_cur"], "left").join(
        prior, F.add_months(spine["mes"], -1) == prior["_prev"], "left"
    )
    cur = F.coalesce(F.col("_c"), F.lit(0).cast("decimal(28,2)"))
    return joined.select("mes", ratio(cur - F.col("_p"), F.col("_p")).alias("growth"))


CALENDAR_GROWTH_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS mes
               FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
dep AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, sum(monto) AS amount
        FROM transacciones WHERE tipo = 'Depósito' GROUP BY 1)
SELECT s.mes,
       CAST(coalesce(c.amount, 0) - p.amount AS DOUBLE) / NULLIF(CAST(p.amount AS DOUBLE), 0) AS growth
FROM spine s
LEFT JOIN dep c ON c.mes = s.mes
LEFT JOIN dep p ON p.mes = CAST(s.mes - INTERVAL 1 MONTH AS DATE)
"""


def status_share(transacciones: DataFrame, status: str, out_col: str) -> DataFrame:
    """Share of rows with ``estado == status`` per type; null ``estado`` counts in the denominator."""
    return transacciones.groupBy("tipo").agg(
        ratio(F.count_if(F.col("estado") == status), F.count(F.lit(1))).alias(out_col)
    )


def completed_share(transacciones: DataFrame) -> DataFrame:
    return status_share(transacciones, COMPLETED, "completed_share")


COMPLETED_SHARE_SQL = """
SELECT tipo, CAST(count(*) FILTER (WHERE estado = 'Completada') AS DOUBLE) / count(*) AS completed_share
FROM transacciones GROUP BY tipo
"""


def rejection_rate(transacciones: DataFrame) -> DataFrame:
    return status_share(transacciones, REJECTED, "rejection_rate")


REJECTION_RATE_SQL = """
SELECT tipo, CAST(count(*) FILTER (WHERE estado = 'Rechazada') AS DOUBLE) / count(*) AS rejection_rate
FROM transacciones GROUP BY tipo
"""


def active_customers(clientes: DataFrame, carteras: DataFrame) -> DataFrame:
    """Distinct customers with an open holding, per segment."""
    holders = active_holdings(carteras).select("cliente_id").distinct()
    return with_segment(holders, clientes).groupBy("segmento").agg(F.count("cliente_id").alias("active_customers"))


ACTIVE_CUSTOMERS_SQL = """
SELECT c.segmento, count(DISTINCT k.cliente_id) AS active_customers
FROM carteras k LEFT JOIN clientes c ON c.cliente_id = k.cliente_id
WHERE k.fecha_cierre IS NULL GROUP BY c.segmento
"""


def executive_summary(
    clientes: DataFrame,
    productos: DataFrame,
    carteras: DataFrame,
    transacciones: DataFrame,
    segments: list[str] | None = ("Premium",),
    categories: list[str] | None = ("Crédito",),
    period: tuple[date, date] | None = YEAR_2024,
) -> DataFrame:
    """The KPI cards under slicers: ``segments`` and ``categories`` filter transactions and holdings;
    ``period`` filters transactions only (the calendar's link to holdings is inactive)."""
    tx, holdings = transacciones, carteras
    if segments is not None:
        chosen = clientes.where(F.col("segmento").isin(list(segments))).select("cliente_id")
        tx = tx.join(chosen, "cliente_id", "left_semi")
        holdings = holdings.join(chosen, "cliente_id", "left_semi")
    if categories is not None:
        chosen = productos.where(F.col("categoria").isin(list(categories))).select("producto_id")
        tx = tx.join(chosen, "producto_id", "left_semi")
        holdings = holdings.join(chosen, "producto_id", "left_semi")
    if period is not None:
        tx = tx.where(in_period("fecha", period))
    tx_cards = tx.agg(
        F.sum("monto").cast("decimal(28,2)").alias("total_amount"),
        F.sum(F.when(F.col("tipo") == DEPOSIT, F.col("monto"))).cast("decimal(28,2)").alias("deposited_amount"),
        ratio(F.count_if(F.col("estado") == COMPLETED), F.count(F.lit(1))).alias("completed_share"),
        ratio(F.count_if(F.col("estado") == REJECTED), F.count(F.lit(1))).alias("rejection_rate"),
    )
    per_customer = active_balance_per_customer(holdings)
    holding_cards = per_customer.agg(
        F.sum("saldo_total").cast("decimal(28,2)").alias("active_balance"),
        F.avg("saldo_total").cast("double").alias("avg_customer_balance"),
        F.count(F.lit(1)).alias("active_customers"),
    )
    return attach_scalars(tx_cards, holding_cards).select(
        "total_amount", "active_balance", "avg_customer_balance", "deposited_amount",
        "completed_share", "rejection_rate", "active_customers",
    )


EXECUTIVE_SUMMARY_SQL = """
WITH seg AS (SELECT cliente_id FROM clientes WHERE segmento = 'Premium'),
cat AS (SELECT producto_id FROM productos WHERE categoria = 'Crédito'),
tx AS (SELECT * FROM transacciones
       WHERE cliente_id IN (SELECT cliente_id FROM seg) AND producto_id IN (SELECT producto_id FROM cat)
         AND fecha >= DATE '2024-01-01' AND fecha < DATE '2025-01-01'),
h AS (SELECT cliente_id, sum(saldo_actual) AS s FROM carteras
      WHERE fecha_cierre IS NULL AND cliente_id IN (SELECT cliente_id FROM seg)
        AND producto_id IN (SELECT producto_id FROM cat)
      GROUP BY cliente_id)
SELECT CAST((SELECT sum(monto) FROM tx) AS DECIMAL(28,2)) AS total_amount,
       CAST((SELECT sum(s) FROM h) AS DECIMAL(28,2)) AS active_balance,
       (SELECT CAST(avg(s) AS DOUBLE) FROM h) AS avg_customer_balance,
       CAST((SELECT sum(monto) FROM tx WHERE tipo = 'Depósito') AS DECIMAL(28,2)) AS deposited_amount,
       (SELECT CAST(count(*) FILTER (WHERE estado = 'Completada') AS DOUBLE) / NULLIF(count(*), 0) FROM tx)
         AS completed_share,
       (SELECT CAST(count(*) FILTER (WHERE estado = 'Rechazada') AS DOUBLE) / NULLIF(count(*), 0) FROM tx)
         AS rejection_rate,
       (SELECT count(*) FROM h) AS active_customers
"""


def customer_detail(clientes: DataFrame, carteras: DataFrame, transacciones: DataFrame) -> DataFrame:
    """One row per customer with active balance and transaction count and amount.

    Each fact is reduced to one row per customer first, then joined, so no join multiplies rows.
    """
    balances = active_holdings(carteras).groupBy("cliente_id").agg(F.sum("saldo_actual").alias("active_balance"))
    tx = transacciones.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("monto").alias("transacted_amount")
    )
    return (
        clientes.select("cliente_id", "nombre", "segmento", "ciudad")
        .join(balances, "cliente_id", "left")
        .join(tx, "cliente_id", "left")
        .select(
            "cliente_id", "nombre", "segmento", "ciudad",
            F.col("active_balance").cast("decimal(28,2)"),
            F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("transaction_count"),
            F.col("transacted_amount").cast("decimal(28,2)"),
        )
    )


CUSTOMER_DETAIL_SQL = """
SELECT c.cliente_id, c.nombre, c.segmento, c.ciudad,
       CAST(b.s AS DECIMAL(28,2)) AS active_balance, coalesce(t.n, 0) AS transaction_count,
       CAST(t.m AS DECIMAL(28,2)) AS transacted_amount
FROM clientes c
LEFT JOIN (SELECT cliente_id, sum(saldo_actual) AS s FROM carteras WHERE fecha_cierre IS NULL
           GROUP BY cliente_id) b ON b.cliente_id = c.cliente_id
LEFT JOIN (SELECT cliente_id, count(*) AS n, sum(monto) AS m FROM transacciones GROUP BY cliente_id) t
  ON t.cliente_id = c.cliente_id
"""


def customer_breakdown(
    clientes: DataFrame, carteras: DataFrame, transacciones: DataFrame, by: str = "segmento"
) -> DataFrame:
    """Customers, active balance and transacted amount per ``by`` (segment or city) of ``clientes``."""
    detail = customer_detail(clientes, carteras, transacciones)
    return detail.groupBy(by).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("active_balance").cast("decimal(28,2)").alias("active_balance"),
        F.sum("transacted_amount").cast("decimal(28,2)").alias("transacted_amount"),
    )


CUSTOMER_BREAKDOWN_SQL = """
SELECT c.segmento, count(*) AS customers, CAST(sum(b.s) AS DECIMAL(28,2)) AS active_balance,
       CAST(sum(t.m) AS DECIMAL(28,2)) AS transacted_amount
FROM clientes c
LEFT JOIN (SELECT cliente_id, sum(saldo_actual) AS s FROM carteras WHERE fecha_cierre IS NULL
           GROUP BY cliente_id) b ON b.cliente_id = c.cliente_id
LEFT JOIN (SELECT cliente_id, sum(monto) AS m FROM transacciones GROUP BY cliente_id) t
  ON t.cliente_id = c.cliente_id
GROUP BY c.segmento
"""


# The same breakdown per city of residence.
CUSTOMER_BREAKDOWN_CITY_SQL = """
SELECT c.ciudad, count(*) AS customers, CAST(sum(b.s) AS DECIMAL(28,2)) AS active_balance,
       CAST(sum(t.m) AS DECIMAL(28,2)) AS transacted_amount
FROM clientes c
LEFT JOIN (SELECT cliente_id, sum(saldo_actual) AS s FROM carteras WHERE fecha_cierre IS NULL
           GROUP BY cliente_id) b ON b.cliente_id = c.cliente_id
LEFT JOIN (SELECT cliente_id, sum(monto) AS m FROM transacciones GROUP BY cliente_id) t
  ON t.cliente_id = c.cliente_id
GROUP BY c.ciudad
"""


def segment_monthly_balance(clientes: DataFrame, carteras: DataFrame) -> DataFrame:
    """Holdings opened per customer segment and opening month, to follow their growth.

    ``opened_holdings`` counts every holding opened that month, ``active_holdings`` and
    ``active_balance`` only those still open, and ``cumulative_active_balance`` runs the active
    balance over the months of each segment (holdings without an opening date form a last, undated
    row). Holdings are first reduced per customer and month, so the customer join and the segment
    grouping see one row per customer and month however many holdings a customer has.
    """
    is_open = F.col("fecha_cierre").isNull()
    per_customer = carteras.groupBy("cliente_id", month_start("fecha_apertura").alias("mes")).agg(
        F.count(F.lit(1)).alias("_opened"),
        F.count_if(is_open).alias("_active"),
        F.sum(F.when(is_open, F.col("saldo_actual"))).alias("_balance"),
    )
    monthly = with_segment(per_customer, clientes).groupBy("segmento", "mes").agg(
        F.sum("_opened").alias("opened_holdings"),
        F.sum("_active").alias("active_holdings"),
        F.coalesce(F.sum("_balance"), F.lit(0)).cast("decimal(28,2)").alias("active_balance"),
    )
    return running_total(
        monthly, "active_balance", "cumulative_active_balance", [F.col("mes").asc_nulls_last()], ["segmento"]
    ).select(
        "segmento", "mes", "opened_holdings", "active_holdings", "active_balance",
        F.col("cumulative_active_balance").cast("decimal(28,2)").alias("cumulative_active_balance"),
    )


SEGMENT_MONTHLY_BALANCE_SQL = """
WITH monthly AS (
  SELECT c.segmento, CAST(date_trunc('month', k.fecha_apertura) AS DATE) AS mes, count(*) AS opened_holdings,
         count(*) FILTER (WHERE k.fecha_cierre IS NULL) AS active_holdings,
         CAST(coalesce(sum(k.saldo_actual) FILTER (WHERE k.fecha_cierre IS NULL), 0) AS DECIMAL(28,2)) AS active_balance
  FROM carteras k LEFT JOIN clientes c ON c.cliente_id = k.cliente_id
  GROUP BY 1, 2)
SELECT segmento, mes, opened_holdings, active_holdings, active_balance,
       CAST(sum(active_balance) OVER (PARTITION BY segmento ORDER BY mes ASC NULLS LAST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))
         AS cumulative_active_balance
FROM monthly
"""


def category_profitability(productos: DataFrame, carteras: DataFrame) -> DataFrame:
    """Active balance, fee income and yield per product category, summed unrounded then rounded to 2 places."""
    base = product_balances(productos, carteras).select(
        "categoria",
        F.col("saldo_total_activo").alias("_b"),
        (F.col("saldo_total_activo") * F.col("comision") / F.lit(100)).alias("_i"),
        (F.col("saldo_total_activo") * F.col("tasa_anual") / F.lit(100)).alias("_y"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return base.groupBy("categoria").agg(
        F.round(F.coalesce(F.sum("_b"), zero), 2).cast("decimal(28,2)").alias("saldo_total_activo"),
        F.round(F.coalesce(F.sum("_i"), zero), 2).cast("decimal(28,2)").alias("ingresos_comision_est"),
        F.round(F.coalesce(F.sum("_y"), zero), 2).cast("decimal(28,2)").alias("rendimiento_estimado"),
    )


CATEGORY_PROFITABILITY_SQL = """
WITH p AS (
  SELECT p.categoria, coalesce(a.saldo, 0) AS b, coalesce(a.saldo, 0) * p.comision / 100 AS i,
         coalesce(a.saldo, 0) * p.tasa_anual / 100 AS y
  FROM productos p
  LEFT JOIN (SELECT producto_id, sum(saldo_actual) AS saldo FROM carteras WHERE fecha_cierre IS NULL
             GROUP BY producto_id) a ON a.producto_id = p.producto_id)
SELECT categoria, CAST(round(coalesce(sum(b), 0), 2) AS DECIMAL(28,2)) AS saldo_total_activo,
       CAST(round(coalesce(sum(i), 0), 2) AS DECIMAL(28,2)) AS ingresos_comision_est,
       CAST(round(coalesce(sum(y), 0), 2) AS DECIMAL(28,2)) AS rendimiento_estimado
FROM p GROUP BY categoria
"""


def concentration(clientes: DataFrame, carteras: DataFrame, by: str = "segmento", k: int = 10) -> DataFrame:
    """Per ``by`` group: its share of the top ``k`` customers by active balance, and its total balance as a
    multiple of the smallest group's total.

    The top ``k`` is an ordered limit (each task keeps ``k`` rows); the group totals are a handful of
    rows, so the minimum is a one-row aggregate joined back.
    """
    balances = (
        active_balance_per_customer(carteras)
        .where(F.col("saldo_total").isNotNull())
        .join(clientes.select("cliente_id", by), "cliente_id")
        .select("cliente_id", by, "saldo_total")
    )
    totals = balances.groupBy(by).agg(F.sum("saldo_total").alias("_total"))
    top = (
        balances.orderBy(F.col("saldo_total").desc(), F.col("cliente_id").asc())
        .limit(k)
        .groupBy(F.col(by).alias("_key"))
        .agg(F.count(F.lit(1)).alias("_top"))
    )
    smallest = totals.agg(F.min("_total").alias("_min"))
    return (
        attach_scalars(totals.join(top, totals[by].eqNullSafe(top["_key"]), "left"), smallest)
        .select(
            by,
            (F.coalesce(F.col("_top"), F.lit(0)) / F.lit(float(k))).alias("top_share"),
            ratio(F.col("_total"), F.col("_min")).alias("volume_multiple"),
        )
    )


CONCENTRATION_SQL = """
WITH b AS (SELECT k.cliente_id, c.segmento, sum(k.saldo_actual) AS bal
           FROM carteras k JOIN clientes c ON c.cliente_id = k.cliente_id
           WHERE k.fecha_cierre IS NULL GROUP BY k.cliente_id, c.segmento
           HAVING sum(k.saldo_actual) IS NOT NULL),
t AS (SELECT segmento, sum(bal) AS total FROM b GROUP BY segmento),
top AS (SELECT segmento, count(*) AS n
        FROM (SELECT * FROM b ORDER BY bal DESC, cliente_id ASC LIMIT 10) x GROUP BY segmento)
SELECT t.segmento, coalesce(top.n, 0) / 10.0 AS top_share,
       CAST(t.total AS DOUBLE) / NULLIF(CAST((SELECT min(total) FROM t) AS DOUBLE), 0) AS volume_multiple
FROM t LEFT JOIN top ON top.segmento IS NOT DISTINCT FROM t.segmento
"""


# The same concentration per city of residence.
CONCENTRATION_CITY_SQL = """
WITH b AS (SELECT k.cliente_id, c.ciudad, sum(k.saldo_actual) AS bal
           FROM carteras k JOIN clientes c ON c.cliente_id = k.cliente_id
           WHERE k.fecha_cierre IS NULL GROUP BY k.cliente_id, c.ciudad
           HAVING sum(k.saldo_actual) IS NOT NULL),
t AS (SELECT ciudad, sum(bal) AS total FROM b GROUP BY ciudad),
top AS (SELECT ciudad, count(*) AS n
        FROM (SELECT * FROM b ORDER BY bal DESC, cliente_id ASC LIMIT 10) x GROUP BY ciudad)
SELECT t.ciudad, coalesce(top.n, 0) / 10.0 AS top_share,
       CAST(t.total AS DOUBLE) / NULLIF(CAST((SELECT min(total) FROM t) AS DOUBLE), 0) AS volume_multiple
FROM t LEFT JOIN top ON top.ciudad IS NOT DISTINCT FROM t.ciudad
"""


def monthly_movements(clients: DataFrame, holdings: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per month: transactions, holdings opened and closed, customers who joined, and holdings open at its end.

    Every table is first reduced to one row per month, so the running total sorts only as many rows as there are months.
    """
    names = ["transactions", "holdings_opened", "holdings_closed", "customers_joined"]
    dated = [(transactions, "fecha"), (holdings, "fecha_apertura"), (holdings, "fecha_cierre"), (clients, "fecha_alta")]
    months = None
    for name, (table, day) in zip(names, dated):
        counts = table.where(F.col(day).isNotNull()).groupBy(month_start(day).alias("mes")).agg(F.count(F.lit(1)).alias(name))
        months = counts if months is None else months.unionByName(counts, allowMissingColumns=True)
    so_far = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.groupBy("mes").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
        .withColumn("open_holdings", F.sum(F.col("holdings_opened") - F.col("holdings_closed")).over(so_far))
    )
