"""Banking reports as jobs: each takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.banking import measures, queries, slicers
from kpiforge.sources.tables import Tables


def bank_monthly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.monthly_movements(t["clientes"], t["carteras"], t["transacciones"])


def bank_monthly_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.monthly_by_type(Tables(spark, tables_dir)["transacciones"])


def bank_top_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.top_balances(t["clientes"], t["carteras"])


def bank_multi_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.multi_product(t["clientes"], t["carteras"])


def bank_top_depositors(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.top_depositors(t["clientes"], t["transacciones"])


def bank_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.at_risk(t["clientes"], t["productos"], t["carteras"], t["transacciones"])


def bank_rejection_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.rejection_by_type(Tables(spark, tables_dir)["transacciones"])


def bank_product_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.product_profitability(t["productos"], t["carteras"])


def bank_deposit_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return queries.deposit_growth(Tables(spark, tables_dir)["transacciones"])


def bank_risk_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return queries.risk_sensitivity(t["clientes"], t["productos"], t["carteras"], t["transacciones"])


def bank_total_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.total_amount(Tables(spark, tables_dir)["transacciones"])


def bank_active_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.active_balance(t["clientes"], t["carteras"])


def bank_avg_customer_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.avg_customer_balance(Tables(spark, tables_dir)["carteras"])


def bank_deposited_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.deposited_amount(Tables(spark, tables_dir)["transacciones"])


def bank_deposits_prior_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.deposits_prior_month(Tables(spark, tables_dir)["transacciones"])


def bank_calendar_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.calendar_growth(Tables(spark, tables_dir)["transacciones"])


def bank_completed_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.completed_share(Tables(spark, tables_dir)["transacciones"])


def bank_rejection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measures.rejection_rate(Tables(spark, tables_dir)["transacciones"])


def bank_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.active_customers(t["clientes"], t["carteras"])


def bank_executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.executive_summary(t["clientes"], t["productos"], t["carteras"], t["transacciones"])


def bank_customer_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.customer_breakdown(t["clientes"], t["carteras"], t["transacciones"])


def bank_customer_breakdown_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.customer_breakdown(t["clientes"], t["carteras"], t["transacciones"], by="ciudad")


def bank_customer_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.customer_detail(t["clientes"], t["carteras"], t["transacciones"])


def bank_category_profitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.category_profitability(t["productos"], t["carteras"])


def bank_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.concentration(t["clientes"], t["carteras"])


def bank_idle_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products without any open holding, with their count of closed holdings."""
    t = Tables(spark, tables_dir)
    return queries.idle_products(t["productos"], t["carteras"])


def bank_segment_monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings opened and active balance per segment and opening month, with the running balance."""
    t = Tables(spark, tables_dir)
    return measures.segment_monthly_balance(t["clientes"], t["carteras"])


def bank_concentration_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return measures.concentration(t["clientes"], t["carteras"], by="ciudad")


# Reference SQL (DuckDB, over views named after the input tables) for each report above.
REFERENCE_SQL = {
    "bank_top_balances": queries.TOP_BALANCES_SQL,
    "bank_multi_product": queries.MULTI_PRODUCT_SQL,
    "bank_top_depositors": queries.TOP_DEPOSITORS_SQL,
    "bank_total_amount": measures.TOTAL_AMOUNT_SQL,
    "bank_active_balance": measures.ACTIVE_BALANCE_SQL,
    "bank_avg_customer_balance": measures.AVG_CUSTOMER_BALANCE_SQL,
    "bank_deposited_amount": measures.DEPOSITED_AMOUNT_SQL,
    "bank_deposits_prior_month": measures.DEPOSITS_PRIOR_MONTH_SQL,
    "bank_calendar_growth": measures.CALENDAR_GROWTH_SQL,
    "bank_completed_share": measures.COMPLETED_SHARE_SQL,
    "bank_rejection_rate": measures.REJECTION_RATE_SQL,
    "bank_active_customers": measures.ACTIVE_CUSTOMERS_SQL,
    "bank_executive_summary": measures.EXECUTIVE_SUMMARY_SQL,
    "bank_customer_breakdown": measures.CUSTOMER_BREAKDOWN_SQL,
    "bank_customer_detail": measures.CUSTOMER_DETAIL_SQL,
    "bank_category_profitability": measures.CATEGORY_PROFITABILITY_SQL,
    "bank_concentration": measures.CONCENTRATION_SQL,
    "bank_customer_breakdown_city": measures.CUSTOMER_BREAKDOWN_CITY_SQL,
    "bank_concentration_city": measures.CONCENTRATION_CITY_SQL,
    "bank_segment_monthly_balance": measures.SEGMENT_MONTHLY_BALANCE_SQL,
    "bank_idle_products": queries.IDLE_PRODUCTS_SQL,
}


def bank_report_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return slicers.report_cube(t["clientes"], t["productos"], t["carteras"], t["transacciones"])


def bank_calendar_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return slicers.calendar_roles(t["transacciones"], t["carteras"], t["clientes"])
