"""Segmentation reports as jobs of ``(spark, tables_dir)``.

Each job reads only the tables it needs and composes the stage operators lazily, so one Spark plan
covers the whole chain; identical sub-plans (the daily traffic reduction used by several stages)
share one shuffle through exchange reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.checks import check_stage_counts, check_unique_key
from kpiforge.session import job_dir, work_dir
from kpiforge.sources.sinks import describe_table, export_csv, read_csv_as_text, replace_table, write_stage
from kpiforge.sources.tables import Tables, table_path
from kpiforge.streaming.segmentation_streams import table_pattern, update_daily_traffic, update_switch_daily
from kpiforge.telecom import adoption, bands, base, campaigns, loads, priority, sites, switch, traffic
from kpiforge.telecom.config import DEFAULT_SCOPE, EXPORT_LAYOUT, RAT_5G, WEEK_SCOPE, Scope


class Segmentation:
    """The stages of one monthly run over the tables of a folder, built on demand and kept."""

    def __init__(self, spark: SparkSession, tables_dir: str, scope: Scope = DEFAULT_SCOPE):
        self.t = Tables(spark, tables_dir)
        self.scope = scope
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` (typically a stage table as written) as stage ``name`` from now on."""
        self._cache[name] = df
        return df

    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: traffic.daily_totals(self.t["traffic"], self.scope))

    @property
    def owners(self) -> DataFrame:
        return self._get("owners", lambda: traffic.capable_owners(self.daily, self.t["terminals"]))

    @property
    def segments(self) -> DataFrame:
        return self._get("segments", lambda: traffic.ownership_segments(self.t["crm"], self.owners))

    @property
    def traffic5g(self) -> DataFrame:
        return self._get("traffic5g", lambda: traffic.traffic_5g(self.daily, self.t["terminals"]))

    @property
    def legacy(self) -> DataFrame:
        return self._get("legacy", lambda: traffic.legacy_traffic(self.daily, self.t["terminals"]))

    @property
    def summary(self) -> DataFrame:
        return self._get("summary", lambda: traffic.legacy_summary(self.legacy))

    @property
    def active(self) -> DataFrame:
        return self._get("active", lambda: traffic.active_users(self.segments, self.traffic5g))

    @property
    def inactive(self) -> DataFrame:
        return self._get("inactive", lambda: traffic.inactive_users(self.segments, self.traffic5g, self.summary))

    @property
    def non_5g(self) -> DataFrame:
        return self._get("non_5g", lambda: traffic.non_5g_usage(self.t["crm"], self.traffic5g, self.summary))

    @property
    def switch_daily(self) -> DataFrame:
        return self._get("switch_daily", lambda: switch.switch_daily(self.t["signalling"], self.t["terminals"]))

    @property
    def switch_summary(self) -> DataFrame:
        return self._get("switch_summary", lambda: switch.switch_summary(self.switch_daily))

    @property
    def switch_by_user(self) -> DataFrame:
        return self._get(
            "switch_by_user", lambda: switch.switch_by_user(switch.switch_two_state(self.switch_summary))
        )

    @property
    def site_traffic(self) -> DataFrame:
        return self._get("site_traffic", lambda: sites.site_traffic(self.t["app_usage"]))

    @property
    def site_locations(self) -> DataFrame:
        return self._get("site_locations", lambda: sites.site_locations(self.t["nodes"], self.t["locations"]))

    @property
    def main_site(self) -> DataFrame:
        return self._get("main_site", lambda: sites.main_site(self.site_traffic, self.site_locations))

    @property
    def enriched(self) -> DataFrame:
        return self._get(
            "enriched", lambda: campaigns.inactive_enriched(self.inactive, self.main_site, self.switch_by_user)
        )

    @property
    def postpaid_campaign(self) -> DataFrame:
        return self._get("postpaid_campaign", lambda: campaigns.postpaid_campaign(self.enriched))

    @property
    def prepaid_heavy(self) -> DataFrame:
        return self._get("prepaid_heavy", lambda: campaigns.prepaid_heavy(self.enriched))

    @property
    def prepaid_campaign(self) -> DataFrame:
        return self._get("prepaid_campaign", lambda: campaigns.prepaid_campaign(self.prepaid_heavy))

    def stage_counts(self) -> DataFrame:
        return check_stage_counts({
            "plan_split": base.plan_split(self.t["crm"]),
            "capable_traffic": traffic.capable_traffic(self.daily, self.t["terminals"]),
            "5g_traffic": self.traffic5g,
            "legacy_traffic": self.legacy,
            "active_users": self.active,
            "inactive_users": self.inactive,
        })


def tel_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.plan_mix(Tables(spark, tables_dir)["crm"])


def tel_plan_card_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.plan_card_mix(Tables(spark, tables_dir)["crm"])


def tel_plan_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.plan_split(Tables(spark, tables_dir)["crm"])


def tel_terminal_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.terminal_dim(Tables(spark, tables_dir)["terminals"])


def tel_capable_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return base.capable_catalog(Tables(spark, tables_dir)["terminals"])


def tel_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return traffic.daily_traffic(s.daily, s.t["terminals"])


def tel_daily_5g_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return traffic.daily_5g_flag(s.daily, s.t["terminals"])


def tel_weekly_5g_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir, WEEK_SCOPE)
    return traffic.weekly_5g_traffic(s.daily, s.t["terminals"])


def tel_capable_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return traffic.capable_traffic(s.daily, s.t["terminals"])


def tel_capable_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return traffic.capable_by_plan(s.t["crm"], s.owners)


def tel_ownership_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).segments


def tel_5g_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Other radios are left out in the scan, since nothing else reads the daily totals here."""
    s = Segmentation(spark, tables_dir)
    s.keep("daily", traffic.daily_totals(s.t["traffic"].where(F.col("rat") == RAT_5G), s.scope))
    return s.traffic5g


def tel_5g_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adoption.retention(tel_5g_traffic(spark, tables_dir))


def tel_5g_longest_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return adoption.longest_gap(s.segments, s.traffic5g, s.scope)


def tel_5g_users_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summaries are stored in the job's folder, from which any later question can be answered too."""
    folder = job_dir(spark, "daily-5g-users", tables_dir)
    return adoption.users_of_ranges(write_stage(adoption.daily_user_sketches(tel_5g_traffic(spark, tables_dir)), folder))


def tel_switch_at_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return adoption.switch_at_traffic(s.daily, s.switch_daily, s.t["terminals"])


def tel_model_switch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return switch.model_switch_rate(s.switch_daily, s.t["terminals"])


def segmentation_opportunity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    return campaigns.opportunity_report(s.enriched, s.t["locations"])


def campaign_priority_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features are written once, so that the passes of the fit don't repeat the joins."""
    s = Segmentation(spark, tables_dir)
    features = priority.owner_features(s.segments, s.traffic5g, s.summary, s.main_site, s.switch_by_user)
    return priority.priority_scores(write_stage(features, f"{work_dir(spark, 'priority')}/features"))


def tel_legacy_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).legacy


def tel_legacy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).summary


def tel_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).active


def tel_inactive_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).inactive


def tel_switch_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).switch_daily


def tel_switch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).switch_summary


def tel_switch_three_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return switch.switch_three_state(Segmentation(spark, tables_dir).switch_summary)


def tel_switch_two_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return switch.switch_two_state(Segmentation(spark, tables_dir).switch_summary)


def tel_switch_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).switch_by_user


def tel_subscriber_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return switch.subscriber_lookup(Segmentation(spark, tables_dir).switch_summary)


def tel_site_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).site_traffic


def tel_site_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).site_locations


def tel_main_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).main_site


def tel_inactive_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).enriched


def tel_urban_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaigns.urban_split(Segmentation(spark, tables_dir).enriched)


def _delivered(listed: DataFrame, list_name: str, tables_dir: str) -> DataFrame:
    """Write a campaign list as headed CSV files and return it with its column types."""
    root = job_dir(listed.sparkSession, f"{list_name}-campaign", tables_dir)
    listed = write_stage(listed, f"{root}/table")
    export_csv(listed, f"{root}/csv")
    return listed


def tel_postpaid_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delivered(Segmentation(spark, tables_dir).postpaid_campaign, "postpaid", tables_dir)


def tel_prepaid_heavy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).prepaid_heavy


def tel_prepaid_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _delivered(Segmentation(spark, tables_dir).prepaid_campaign, "prepaid", tables_dir)


def tel_campaign_switch_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    s.keep("enriched", write_stage(s.enriched, f"{work_dir(spark, 'switch-mix')}/inactive_enriched"))
    return campaigns.campaign_switch_mix(s.postpaid_campaign, s.prepaid_campaign)


def tel_non_5g_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Segmentation(spark, tables_dir).non_5g


def tel_non_5g_prepaid_cut(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.non_5g_prepaid_cut(Segmentation(spark, tables_dir).non_5g)


def tel_traffic_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.traffic_bands(Segmentation(spark, tables_dir).non_5g)


def tel_traffic_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.traffic_percentiles_approx(Segmentation(spark, tables_dir).non_5g)


def tel_daily_5g_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.daily_5g_users(tel_5g_traffic(spark, tables_dir))


def tel_daily_5g_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.daily_5g_users_approx(tel_5g_traffic(spark, tables_dir))


def check_unique_crm_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_unique_key(Tables(spark, tables_dir)["crm"], "msisdn")


def check_segmentation_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Segmentation(spark, tables_dir)
    s.keep("daily", write_stage(s.daily, f"{work_dir(spark, 'stage-counts')}/daily"))
    return s.stage_counts()


CHECK_UNIQUE_KEY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT msisdn) AS distinct_key_count,
       count(*) = count(DISTINCT msisdn) AND count(*) FILTER (WHERE msisdn IS NULL) = 0 AS is_unique
FROM crm
"""

CHECK_STAGE_COUNTS_SQL = f"""WITH {traffic.LEGACY_CTE},
split AS ({base.PLAN_SPLIT_SQL})
SELECT 'plan_split' AS stage, count(*) AS row_count, count(DISTINCT msisdn) AS distinct_msisdn FROM split
UNION ALL SELECT 'capable_traffic', count(*), count(DISTINCT msisdn) FROM capable
UNION ALL SELECT '5g_traffic', count(*), count(DISTINCT msisdn) FROM traffic5g
UNION ALL SELECT 'legacy_traffic', count(*), count(DISTINCT msisdn) FROM legacy
UNION ALL SELECT 'active_users', count(*), count(DISTINCT msisdn) FROM active
UNION ALL SELECT 'inactive_users', count(*), count(DISTINCT msisdn) FROM inactive
"""

# Reference SQL (DuckDB, over views named after the input tables) for the reports above.
REFERENCE_SQL = {
    "tel_plan_mix": base.PLAN_MIX_SQL,
    "tel_plan_card_mix": base.PLAN_CARD_MIX_SQL,
    "tel_plan_split": base.PLAN_SPLIT_SQL,
    "tel_terminal_dim": base.TERMINAL_DIM_SQL,
    "tel_capable_catalog": base.CAPABLE_CATALOG_SQL,
    "tel_daily_traffic": traffic.DAILY_TRAFFIC_SQL,
    "tel_daily_5g_flag": traffic.DAILY_5G_FLAG_SQL,
    "tel_capable_traffic": traffic.CAPABLE_TRAFFIC_SQL,
    "tel_weekly_5g_traffic": traffic.WEEKLY_5G_TRAFFIC_SQL,
    "tel_capable_by_plan": traffic.CAPABLE_BY_PLAN_SQL,
    "tel_ownership_segments": traffic.OWNERSHIP_SEGMENTS_SQL,
    "tel_5g_traffic": traffic.TRAFFIC_5G_SQL,
    "tel_legacy_traffic": traffic.LEGACY_TRAFFIC_SQL,
    "tel_legacy_summary": traffic.LEGACY_SUMMARY_SQL,
    "tel_active_users": traffic.ACTIVE_USERS_SQL,
    "tel_inactive_users": traffic.INACTIVE_USERS_SQL,
    "tel_non_5g_usage": traffic.NON_5G_USAGE_SQL,
    "tel_non_5g_prepaid_cut": traffic.NON_5G_PREPAID_CUT_SQL,
    "tel_daily_5g_users": bands.DAILY_5G_USERS_SQL,
    "tel_traffic_bands": bands.TRAFFIC_BANDS_SQL,
    "tel_switch_daily": switch.SWITCH_DAILY_SQL,
    "tel_switch_summary": switch.SWITCH_SUMMARY_SQL,
    "tel_switch_three_state": switch.SWITCH_THREE_STATE_SQL,
    "tel_switch_two_state": switch.SWITCH_TWO_STATE_SQL,
    "tel_switch_by_user": switch.SWITCH_BY_USER_SQL,
    "tel_subscriber_lookup": switch.SUBSCRIBER_LOOKUP_SQL,
    "tel_site_traffic": sites.SITE_TRAFFIC_SQL,
    "tel_site_locations": sites.SITE_LOCATIONS_SQL,
    "tel_main_site": sites.MAIN_SITE_SQL,
    "tel_inactive_enriched": campaigns.INACTIVE_ENRICHED_SQL,
    "tel_urban_split": campaigns.URBAN_SPLIT_SQL,
    "tel_postpaid_campaign": campaigns.POSTPAID_CAMPAIGN_SQL,
    "tel_prepaid_heavy": campaigns.PREPAID_HEAVY_SQL,
    "tel_prepaid_campaign": campaigns.PREPAID_CAMPAIGN_SQL,
    "tel_campaign_switch_mix": campaigns.CAMPAIGN_SWITCH_MIX_SQL,
    "check_unique_crm_key": CHECK_UNIQUE_KEY_SQL,
    "check_segmentation_stage_counts": CHECK_STAGE_COUNTS_SQL,
}


# --- loads, stage tables, exports and streams ---------------------------------------------------------
# These jobs write. Each keeps its results of an input folder in one place of the session's checkpoint area, so
# that a rerun replaces them and a stream resumes, and returns what it wrote, read back.


def traffic_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "traffic-load", tables_dir)
    return loads.load_traffic_batches(Tables(spark, tables_dir)["traffic"], f"{root}/traffic_daily", f"{root}/quarantine")


def signalling_family_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "signalling-load", tables_dir)
    return loads.load_signalling_family(Tables(spark, tables_dir)["signalling"], f"{root}/signalling")


def app_usage_family_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "app-usage-load", tables_dir)
    return loads.load_app_usage_family(Tables(spark, tables_dir)["app_usage"], f"{root}/app_usage")


STAGE_TABLE = "kpiforge_crm_plan_split"


def stage_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_table(base.plan_split(Tables(spark, tables_dir)["crm"]), STAGE_TABLE, "parquet")


def export_campaign_lists(s: Segmentation, root: str) -> DataFrame:
    """Write both lists as headed CSV folders under ``root`` and return them as read back."""
    frames = []
    for list_name, df in (("postpaid", s.postpaid_campaign), ("prepaid", s.prepaid_campaign)):
        path = f"{root}/{list_name}"
        export_csv(df, path)
        back = read_csv_as_text(s.t.spark, path, EXPORT_LAYOUT)
        frames.append(back.select(F.lit(list_name).alias("list_name"), *EXPORT_LAYOUT))
    return frames[0].unionByName(frames[1])


def campaign_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both lists come from the enriched inactive owners; that stage is written once and both
    exports read it, instead of each list running the whole segmentation again. The daily traffic
    reduction is written first, so the owners, 5G and legacy stages all read it and the raw
    traffic table is scanned once."""
    root = job_dir(spark, "campaign-lists", tables_dir)
    s = Segmentation(spark, tables_dir)
    s.keep("daily", write_stage(s.daily, f"{root}/stages/daily"))
    s.keep("enriched", write_stage(s.enriched, f"{root}/stages/inactive_enriched"))
    return export_campaign_lists(s, f"{root}/lists")


def table_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns as stored, also those that the library does not declare."""
    return describe_table(spark.read.parquet(table_path(tables_dir, "traffic")))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir)["traffic"].limit(20)


def tel_daily_traffic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "daily-traffic-stream", tables_dir)
    return update_daily_traffic(
        spark, table_pattern(tables_dir, "traffic"), Tables(spark, tables_dir)["terminals"],
        f"{root}/daily_traffic", f"{root}/checkpoint",
    )


def tel_switch_daily_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_dir(spark, "switch-daily-stream", tables_dir)
    return update_switch_daily(
        spark, table_pattern(tables_dir, "signalling"), Tables(spark, tables_dir)["terminals"],
        f"{root}/switch_daily", f"{root}/checkpoint",
    )


APP_USAGE_FAMILY_SQL = """
SELECT app, msisdn, ran_ne_id, rat, l4_ul_throughput, l4_dw_throughput,
       CASE app WHEN 0 THEN 'streaming' WHEN 1 THEN 'voip' WHEN 2 THEN 'ftp' WHEN 3 THEN 'other'
                WHEN 4 THEN 'file_access' WHEN 5 THEN 'messaging' WHEN 6 THEN 'browsing' WHEN 7 THEN 'email' END
         AS app_name
FROM app_usage
"""

SIGNALLING_FAMILY_SQL = """
SELECT node, msisdn, imsi, imei, sv, proc_starttime, proc_type, dcnr, proc_succed_flag,
       CAST(to_timestamp(proc_starttime) AT TIME ZONE 'UTC' AS DATE) AS myday
FROM signalling
"""

TRAFFIC_BATCH_LOAD_SQL = """
SELECT *, CAST(strptime(substr(CAST(batchno AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS day
FROM traffic
WHERE length(CAST(batchno AS VARCHAR)) = 12 AND msisdn IS NOT NULL
  AND try_strptime(substr(CAST(batchno AS VARCHAR), 1, 8), '%Y%m%d') IS NOT NULL
"""

TABLE_DESCRIBE_SQL = """
SELECT CAST(column_index AS INTEGER) AS position, column_name AS col_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS data_type
FROM (SELECT row_number() OVER () AS column_index, column_name, column_type AS data_type
      FROM (DESCRIBE SELECT * FROM traffic)) d
"""

REFERENCE_SQL.update({
    "app_usage_family_load": APP_USAGE_FAMILY_SQL,
    "signalling_family_load": SIGNALLING_FAMILY_SQL,
    "traffic_batch_load": TRAFFIC_BATCH_LOAD_SQL,
    "stage_table_replace": base.PLAN_SPLIT_SQL,
    "tel_daily_traffic_stream": traffic.DAILY_TRAFFIC_SQL,
    "tel_switch_daily_stream": switch.SWITCH_DAILY_SQL,
})
