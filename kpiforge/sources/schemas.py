"""Declared schemas of the input tables, one StructType each.

Reading with a declared schema fixes the column types the jobs rely on (money as decimal(18,2),
dates as dates, epoch seconds as bigint) instead of trusting whatever a file carries.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    # subscriber segmentation
    "crm": "msisdn STRING, tipo STRING, card STRING",
    "traffic": (
        "batchno BIGINT, msisdn STRING, imsi STRING, tac STRING, rat BIGINT, "
        "l4_ul_throughput DOUBLE, l4_dw_throughput DOUBLE"
    ),
    "terminals": (
        "tac STRING, ter_brand_name STRING, ter_model_name STRING, ter_modename STRING, "
        "ter_type_name_en STRING, ter_type_id INT, terband STRING"
    ),
    "signalling": (
        "node INT, msisdn STRING, imsi STRING, imei STRING, sv STRING, proc_starttime BIGINT, "
        "proc_type INT, dcnr INT, proc_succed_flag INT"
    ),
    "app_usage": (
        "app INT, msisdn STRING, ran_ne_id BIGINT, rat BIGINT, "
        "l4_ul_throughput DOUBLE, l4_dw_throughput DOUBLE"
    ),
    "nodes": "ran_ne_id BIGINT, ne_name STRING, ne_ip STRING, ne_ip_type INT",
    "locations": (
        "bscrnc_name STRING, xpos DOUBLE, ypos DOUBLE, layer2name STRING, layer3name STRING, "
        "access_type STRING"
    ),
    # retail banking
    "clientes": "cliente_id BIGINT, nombre STRING, segmento STRING, ciudad STRING, fecha_alta DATE",
    "productos": (
        "producto_id BIGINT, nombre STRING, categoria STRING, tasa_anual DECIMAL(5,2), "
        "comision DECIMAL(5,2)"
    ),
    "transacciones": (
        "transaccion_id BIGINT, cliente_id BIGINT, producto_id BIGINT, fecha DATE, tipo STRING, "
        "estado STRING, monto DECIMAL(18,2)"
    ),
    "carteras": (
        "cartera_id BIGINT, cliente_id BIGINT, producto_id BIGINT, saldo_actual DECIMAL(18,2), "
        "fecha_apertura DATE, fecha_cierre DATE"
    ),
    # site rollout
    "sites": (
        "site_id STRING, mos_plan_date DATE, mos_actual_date DATE, swap_plan_date DATE, "
        "swap_actual_date DATE, qc_plan_date DATE, qc_actual_date DATE, atp_plan_date DATE, "
        "atp_actual_date DATE, rev_logistic_plan_date DATE, rev_logistic_actual_date DATE, "
        "pre_plan_start DATE, pre_plan_end DATE, pre_actual_start DATE, pre_actual_end DATE"
    ),
    "clock": (
        "account STRING, name STRING, company STRING, clock_time TIMESTAMP_NTZ, direction STRING, "
        "site_name STRING"
    ),
    "clock_scans": (
        "account STRING, name STRING, company STRING, site_name STRING, clock_time TIMESTAMP_NTZ, direction STRING"
    ),
    "teams": "team_date DATE, qty_teams INT",
    # generic event log
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
}


def schema(name: str) -> StructType:
    """The declared StructType of table ``name``."""
    return StructType.fromDDL(DDL[name])
