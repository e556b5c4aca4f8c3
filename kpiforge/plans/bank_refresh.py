"""Refresh of the banking report: import the four tables, then recompute every measure and visual table.

The import writes a snapshot of ``clientes``, ``productos``, ``carteras`` and ``transacciones`` into the
refresh folder, so every visual is computed from the same data even if the sources change meanwhile.
The report's slicers (customer segments, product categories, a period) filter the facts through semi
joins to the filtered dimensions; the period filters transactions only, since the calendar's link to
holdings is inactive. Each measure and visual table is written under ``<refresh>/visuals/<name>``;
the imports, and then the visuals, are written as concurrent jobs since none reads another.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.banking import measures, queries
from kpiforge.banking.queries import YEAR_2024, in_period
from kpiforge.sources.sinks import run_concurrently
from kpiforge.sources.tables import Tables

BANK_TABLES = ("clientes", "productos", "carteras", "transacciones")


def import_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str) -> dict[str, DataFrame]:
    """Copy the four tables into ``snapshot_dir`` (concurrently) and return them as read back."""
    tables = {name: Tables(spark, tables_dir)[name] for name in BANK_TABLES}
    run_concurrently([
        (lambda df=df, name=name: df.write.mode("overwrite").parquet(f"{snapshot_dir}/{name}"))
        for name, df in tables.items()
    ])
    return {name: spark.read.schema(df.schema).parquet(f"{snapshot_dir}/{name}") for name, df in tables.items()}


def apply_slicers(
    tables: dict[str, DataFrame],
    segments: list[str] | None = ("Premium",),
    categories: list[str] | None = ("Crédito",),
    period: tuple[date, date] | None = YEAR_2024,
) -> dict[str, DataFrame]:
    """The tables as the report sees them under its slicers."""
    clientes, productos = tables["clientes"], tables["productos"]
    carteras, transacciones = tables["carteras"], tables["transacciones"]
    if segments is not None:
        clientes = clientes.where(F.col("segmento").isin(list(segments)))
        ids = clientes.select("cliente_id")
        carteras = carteras.join(ids, "cliente_id", "left_semi")
        transacciones = transacciones.join(ids, "cliente_id", "left_semi")
    if categories is not None:
        productos = productos.where(F.col("categoria").isin(list(categories)))
        ids = productos.select("producto_id")
        carteras = carteras.join(ids, "producto_id", "left_semi")
        transacciones = transacciones.join(ids, "producto_id", "left_semi")
    if period is not None:
        transacciones = transacciones.where(in_period("fecha", period))
    return {"clientes": clientes, "productos": productos, "carteras": carteras, "transacciones": transacciones}


def visuals(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    c, p, k, tx = t["clientes"], t["productos"], t["carteras"], t["transacciones"]
    return {
        "total_amount": measures.total_amount(tx),
        "active_balance": measures.active_balance(c, k),
        "avg_customer_balance": measures.avg_customer_balance(k),
        "deposited_amount": measures.deposited_amount(tx),
        "completed_share": measures.completed_share(tx),
        "rejection_rate": measures.rejection_rate(tx),
        "active_customers": measures.active_customers(c, k),
        "customer_breakdown_segment": measures.customer_breakdown(c, k, tx, "segmento"),
        "customer_breakdown_city": measures.customer_breakdown(c, k, tx, "ciudad"),
        "customer_detail": measures.customer_detail(c, k, tx),
        "category_profitability": measures.category_profitability(p, k),
        "concentration": measures.concentration(c, k),
        "monthly_by_type": queries.monthly_by_type(tx),
        "top_balances": queries.top_balances(c, k),
        "product_profitability": queries.product_profitability(p, k),
    }


def refresh_report(
    spark: SparkSession,
    tables_dir: str,
    refresh_dir: str,
    segments: list[str] | None = ("Premium",),
    categories: list[str] | None = ("Crédito",),
    period: tuple[date, date] | None = YEAR_2024,
) -> DataFrame:
    """Import, recompute and write every visual under the slicers; return ``visual, row_count``."""
    imported = import_snapshot(spark, tables_dir, f"{refresh_dir}/import")
    sliced = apply_slicers(imported, segments, categories, period)
    summary = measures.executive_summary(
        imported["clientes"], imported["productos"], imported["carteras"], imported["transacciones"],
        segments, categories, period,
    )
    # These two look one month back, so they see deposits from before the slicer's period.
    deposits = apply_slicers(imported, segments, categories, None)["transacciones"]
    months = period or YEAR_2024
    outputs = {
        "executive_summary": summary, **visuals(sliced),
        "deposits_prior_month": measures.deposits_prior_month(deposits, months),
        "calendar_growth": measures.calendar_growth(deposits, months),
    }
    written = [(name, f"{refresh_dir}/visuals/{name}") for name in outputs]
    run_concurrently([
        (lambda df=outputs[name], path=path: df.write.mode("overwrite").parquet(path)) for name, path in written
    ])
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("visual"), "row_count")
        for name, path in written
    ]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
