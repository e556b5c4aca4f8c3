"""The report's measures under every choice a reader can make: segment and category slicers, and the date role and level of
the calendar. Each fact table is read once and reduced to a few rows per choice, however many choices there are."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.banking.queries import COMPLETED, DEPOSIT, REJECTED, YEAR_2024, active_holdings, in_period
from kpiforge.functions import month_start, ratio
from kpiforge.operators.dates import by_level, calendar_table
from kpiforge.operators.relational import attach_scalars

CHOICES = ["segmento", "categoria"]
MONEY = "decimal(28,2)"


def with_choices(facts: DataFrame, clientes: DataFrame, productos: DataFrame) -> DataFrame:
    """Facts with the segment of their customer and the category of their product, null where these are unknown."""
    return (
        facts.join(clientes.select("cliente_id", "segmento"), "cliente_id", "left")
        .join(productos.select("producto_id", "categoria"), "producto_id", "left")
    )


def _chosen(grouped: DataFrame, column: str) -> F.Column:
    """Of rows grouped with and without a column, those that stand for a choice: no choice, or a value that is known."""
    return (F.col(f"_all_{column}") == 1) | F.col(column).isNotNull()


def _per_choice(facts: DataFrame, keys: list[str], columns: list[str], measures: list[F.Column]) -> DataFrame:
    """Measures for every value of each column and, with the column null, over all its values, unknown ones included."""
    sets = [[]]
    for column in columns:
        sets += [[*chosen, column] for chosen in sets]
    grouped = facts.groupingSets([[F.col(c) for c in (*keys, *chosen)] for chosen in sets], *keys, *columns).agg(
        *measures, *[F.grouping(c).alias(f"_all_{c}") for c in columns]
    )
    for column in columns:
        grouped = grouped.where(_chosen(grouped, column)).drop(f"_all_{column}")
    return grouped


def report_cube(
    clientes: DataFrame, productos: DataFrame, carteras: DataFrame, transacciones: DataFrame, period: tuple[date, date] = YEAR_2024
) -> DataFrame:
    """All nine measures of the report per month of ``period``, segment choice and category choice; null means no choice.

    Transactions are summed per month, segment and category before they meet the choices. Holdings are summed per customer
    and category choice first, so that a customer counts once under each segment choice. Every month and pair of choices has
    a row, with null sums and shares and zero counts where there is nothing."""
    start, end = period
    before = F.add_months(F.lit(start), -1)
    moved = with_choices(transacciones.where((F.col("fecha") >= before) & (F.col("fecha") < F.lit(end))), clientes, productos)
    monthly = moved.groupBy(month_start("fecha").alias("mes"), *CHOICES).agg(
        F.sum("monto").alias("total"), F.sum(F.when(F.col("tipo") == DEPOSIT, F.col("monto"))).alias("deposited"),
        F.count_if(F.col("estado") == COMPLETED).alias("completed"), F.count_if(F.col("estado") == REJECTED).alias("rejected"),
        F.count(F.lit(1)).alias("n"),
    )
    flows = _per_choice(monthly, ["mes"], CHOICES, [F.sum(c).alias(c) for c in ("total", "deposited", "completed", "rejected", "n")])

    held = with_choices(active_holdings(carteras), clientes, productos)
    customers = _per_choice(held, ["cliente_id", "segmento"], ["categoria"], [F.sum("saldo_actual").alias("balance")])
    stocks = _per_choice(customers, ["categoria"], ["segmento"], [
        F.sum("balance").alias("active_balance"), F.avg("balance").alias("avg_customer_balance"),
        F.count("cliente_id").alias("active_customers"),
    ])

    choices = attach_scalars(clientes.agg(F.collect_set("segmento").alias("segments")), productos.agg(F.collect_set("categoria").alias("categories")))
    none = F.array(F.lit(None).cast("string"))
    spine = (
        choices.select(F.explode(F.concat("segments", none)).alias("segmento"), "categories")
        .select("segmento", F.explode(F.concat("categories", none)).alias("categoria"))
        .withColumn("mes", F.explode(F.sequence(before, F.date_sub(F.lit(end), 1), F.expr("INTERVAL 1 MONTH"))))
    )
    same = lambda left, right, *keys: [left[k].eqNullSafe(right[k]) for k in keys]
    rows = spine.join(flows, same(spine, flows, "mes", *CHOICES), "left").drop(*[flows[c] for c in ("mes", *CHOICES)])
    rows = rows.join(stocks, same(rows, stocks, *CHOICES), "left").drop(*[stocks[c] for c in CHOICES])
    prior = F.lag("deposited").over(Window.partitionBy(*CHOICES).orderBy("mes"))
    nothing = F.lit(0).cast(MONEY)
    return rows.withColumn("prior", prior).where(in_period("mes", period)).select(
        "mes", *CHOICES,
        F.col("total").cast(MONEY).alias("total_amount"),
        F.col("deposited").cast(MONEY).alias("deposited_amount"),
        F.col("prior").cast(MONEY).alias("prior_month_amount"),
        ratio(F.coalesce("deposited", nothing) - F.col("prior"), F.col("prior")).alias("deposit_growth"),
        ratio("completed", "n").alias("completed_share"),
        ratio("rejected", "n").alias("rejection_rate"),
        F.col("active_balance").cast(MONEY).alias("active_balance"),
        F.col("avg_customer_balance").cast("double").alias("avg_customer_balance"),
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
    )


REPORT_CUBE_SQL = """
WITH months AS (SELECT CAST(d AS DATE) AS mes FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)),
spine AS (
  SELECT mes, segmento, categoria FROM months,
    (SELECT DISTINCT segmento FROM clientes WHERE segmento IS NOT NULL UNION ALL SELECT NULL) s,
    (SELECT DISTINCT categoria FROM productos WHERE categoria IS NOT NULL UNION ALL SELECT NULL) c),
tx AS (
  SELECT CAST(date_trunc('month', t.fecha) AS DATE) AS mes, t.tipo, t.estado, t.monto, c.segmento, p.categoria
  FROM transacciones t LEFT JOIN clientes c ON c.cliente_id = t.cliente_id LEFT JOIN productos p ON p.producto_id = t.producto_id),
held AS (
  SELECT k.cliente_id, k.saldo_actual, c.segmento, p.categoria
  FROM carteras k LEFT JOIN clientes c ON c.cliente_id = k.cliente_id LEFT JOIN productos p ON p.producto_id = k.producto_id
  WHERE k.fecha_cierre IS NULL),
flows AS (
  SELECT s.mes, s.segmento, s.categoria, sum(t.monto) AS total, sum(t.monto) FILTER (WHERE t.tipo = 'Depósito') AS deposited,
         count(*) FILTER (WHERE t.estado = 'Completada') / CAST(nullif(count(t.mes), 0) AS DOUBLE) AS completed_share,
         count(*) FILTER (WHERE t.estado = 'Rechazada') / CAST(nullif(count(t.mes), 0) AS DOUBLE) AS rejection_rate
  FROM spine s LEFT JOIN tx t ON t.mes = s.mes AND (s.segmento IS NULL OR t.segmento = s.segmento)
    AND (s.categoria IS NULL OR t.categoria = s.categoria)
  GROUP BY ALL),
priors AS (
  SELECT s.mes, s.segmento, s.categoria, sum(t.monto) AS prior
  FROM spine s JOIN tx t ON t.mes = CAST(s.mes - INTERVAL 1 MONTH AS DATE) AND t.tipo = 'Depósito'
    AND (s.segmento IS NULL OR t.segmento = s.segmento) AND (s.categoria IS NULL OR t.categoria = s.categoria)
  GROUP BY ALL),
customers AS (
  SELECT s.segmento, s.categoria, h.cliente_id, sum(h.saldo_actual) AS balance
  FROM (SELECT DISTINCT segmento, categoria FROM spine) s JOIN held h
    ON (s.segmento IS NULL OR h.segmento = s.segmento) AND (s.categoria IS NULL OR h.categoria = s.categoria)
  GROUP BY ALL),
stocks AS (
  SELECT segmento, categoria, sum(balance) AS active_balance, avg(balance) AS avg_balance, count(*) AS active_customers
  FROM customers GROUP BY ALL)
SELECT f.mes, f.segmento, f.categoria, CAST(f.total AS DECIMAL(28,2)) AS total_amount,
       CAST(f.deposited AS DECIMAL(28,2)) AS deposited_amount, CAST(p.prior AS DECIMAL(28,2)) AS prior_month_amount,
       CAST(coalesce(f.deposited, 0) - p.prior AS DOUBLE) / nullif(CAST(p.prior AS DOUBLE), 0) AS deposit_growth,
       f.completed_share, f.rejection_rate, CAST(k.active_balance AS DECIMAL(28,2)) AS active_balance,
       CAST(k.avg_balance AS DOUBLE) AS avg_customer_balance, coalesce(k.active_customers, 0) AS active_customers
FROM flows f
LEFT JOIN priors p ON p.mes = f.mes AND p.segmento IS NOT DISTINCT FROM f.segmento AND p.categoria IS NOT DISTINCT FROM f.categoria
LEFT JOIN stocks k ON k.segmento IS NOT DISTINCT FROM f.segmento AND k.categoria IS NOT DISTINCT FROM f.categoria
"""


def calendar_roles(transacciones: DataFrame, carteras: DataFrame, clientes: DataFrame) -> DataFrame:
    """Records, distinct customers and amounts per month, quarter and year under each date role: ``date_role, level, period,
    records, customers, amount``. The roles are the transaction's date, a holding's opening and closing, and the customer's
    first day. The calendar covers whole years over all roles, so periods without anything appear too.

    Every fact table is read once and reduced per month and customer, from which all levels follow."""
    role = lambda name, amount: F.struct(
        F.lit(name).alias("date_role"), month_start(name).alias("month"), amount.cast(MONEY).alias("amount")
    )
    none = F.lit(None)
    dated = (
        transacciones.select("cliente_id", F.inline(F.array(role("fecha", F.col("monto")))))
        .unionByName(carteras.select("cliente_id", F.inline(F.array(*[role(c, F.col("saldo_actual")) for c in ("fecha_apertura", "fecha_cierre")]))))
        .unionByName(clientes.select("cliente_id", F.inline(F.array(role("fecha_alta", none)))))
        .where(F.col("month").isNotNull())
    )
    monthly = dated.groupBy("date_role", "month", "cliente_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    found = (
        monthly.select("date_role", "cliente_id", "n", "amount", F.inline(by_level("month")))
        .groupBy("date_role", "level", "period", "cliente_id").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
        .groupBy("date_role", "level", "period")
        .agg(F.sum("n").alias("records"), F.count("cliente_id").alias("customers"), F.sum("amount").alias("amount"))
    )
    roles = F.explode(F.array(*map(F.lit, ("fecha", "fecha_apertura", "fecha_cierre", "fecha_alta")))).alias("date_role")
    periods = calendar_table(monthly, "month").select(F.inline(by_level("date"))).distinct().select(roles, "level", "period")
    return periods.join(found, ["date_role", "level", "period"], "left").select(
        "date_role", "level", "period", F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("customers", F.lit(0)).alias("customers"), F.col("amount").cast(MONEY).alias("amount"),
    )


CALENDAR_ROLES_SQL = """
WITH dated AS (
  SELECT 'fecha' AS date_role, fecha AS day, cliente_id, monto AS amount FROM transacciones
  UNION ALL SELECT 'fecha_apertura', fecha_apertura, cliente_id, saldo_actual FROM carteras
  UNION ALL SELECT 'fecha_cierre', fecha_cierre, cliente_id, saldo_actual FROM carteras
  UNION ALL SELECT 'fecha_alta', fecha_alta, cliente_id, NULL FROM clientes),
bounds AS (SELECT date_trunc('year', min(day)) AS lo, date_trunc('year', max(day)) + INTERVAL 1 YEAR AS hi FROM dated),
days AS (SELECT CAST(unnest(range(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
levels AS (SELECT unnest(['month', 'quarter', 'year']) AS level),
periods AS (SELECT DISTINCT r.date_role, l.level, CAST(date_trunc(l.level, d.day) AS DATE) AS period
            FROM days d, levels l, (SELECT unnest(['fecha', 'fecha_apertura', 'fecha_cierre', 'fecha_alta']) AS date_role) r)
SELECT p.date_role, p.level, p.period, count(x.day) AS records, count(DISTINCT x.cliente_id) AS customers,
       CAST(sum(x.amount) AS DECIMAL(28,2)) AS amount
FROM periods p LEFT JOIN dated x ON x.date_role = p.date_role AND date_trunc(p.level, x.day) = p.period
GROUP BY p.date_role, p.level, p.period
"""
