"""Parameters of the monthly 5G handset segmentation, with the defaults of the May 2026 run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Scope:
    """Which traffic belongs to the run: home subscribers (IMSI prefix) over an inclusive day range."""

    imsi_prefix: str = "00101"
    start: date = date(2026, 5, 1)
    end: date = date(2026, 5, 31)


DEFAULT_SCOPE = Scope()

# the one-week scope of the weekly 5G traffic table
WEEK_SCOPE = Scope(start=date(2026, 5, 18), end=date(2026, 5, 24))

# handset descriptive attributes carried from the terminal catalogue
ATTRS = ["ter_brand_name", "ter_model_name", "ter_modename", "ter_type_name_en"]

# band code of NR band n78 in the catalogue's comma-separated band list (matched as a substring)
N78_BAND = "5078"

# radio access technology codes
RAT_5G = 9
RAT_LTE = 6
LEGACY_RATS = (1, 2, 5, 6)

# daily volume floors, in bytes, compared strictly ("more than")
MIN_5G_BYTES = 1024
MIN_LEGACY_BYTES = 1048576

# handset type ids accepted for switch-state evidence, per core node
TYPES_BY_NODE = {
    1: (0, 3, 5),
    2: (0, 3, 5),
    3: (0, 3, 5),
    4: (0, 3, 5),
    5: (0, 3, 5),
    6: (0, 3, 5),
    7: (6, 0, 4, 11, 5),
}

# signalling procedure types: attach, tracking-area update, 5G registration
PROC_ATTACH = 100
PROC_TAU = 103
PROC_5G_REGISTRATION = 126

# plan codes of the subscriber list
PLAN_LABELS = {"0": "PREPAID", "1": "POSTPAID"}
CARD_LABELS = {"1": "USIM", "0": "SIM"}

# application groups of the per-site usage sources, by code
APP_NAMES = {
    0: "streaming",
    1: "voip",
    2: "ftp",
    3: "other",
    4: "file_access",
    5: "messaging",
    6: "browsing",
    7: "email",
}

# prepaid legacy volume that makes a subscriber "heavy", in GB
HEAVY_PREPAID_GB = 15
# legacy volume, in GB and inclusive, from which a prepaid subscriber without 5G traffic (owner of a
# 5G handset or not) belongs to the heavy non-5G cohort
NON_5G_PREPAID_CUT_GB = 26.0

# switch evidence spot-check numbers
LOOKUP_MSISDNS = ("70000001", "70000002", "70000003")

MSISDN_LENGTH = 8

# layout of the exported campaign lists, in file column order
EXPORT_LAYOUT = [
    "msisdn", "last_tac", "ter_brand_name", "ter_modename", "ter_type_name_en", "diff_tac_count",
    "total_traffic_gb", "days_w_traff_over_1mb", "site_name", "departamento", "traffic_main_site_mb",
    "switch_status", "ter_model_name",
]


@dataclass(frozen=True)
class Thresholds:
    min_5g_bytes: int = MIN_5G_BYTES
    min_legacy_bytes: int = MIN_LEGACY_BYTES
    heavy_prepaid_gb: float = HEAVY_PREPAID_GB
    types_by_node: dict = field(default_factory=lambda: dict(TYPES_BY_NODE))
