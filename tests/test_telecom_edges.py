"""Small hand-built inputs with hand-computed answers for the segmentation rules: the scope's batch
bounds, strict volume floors, node-specific handset types, switch evidence counts, the urban flag,
the main-site tie break and legacy volume per catalogue description. Numbers, IMEIs and handsets
below are made up for the tests."""

from kpiforge.sources.schemas import DDL
from kpiforge.telecom import campaigns, sites, switch, traffic

CAPABLE_TYPE_3 = "35000001"
CAPABLE_TYPE_4 = "35000002"
LEGACY_ONLY = "35000009"

TERMINALS = [
    (CAPABLE_TYPE_3, "Brand A", "Model A", "A1", "Smartphone", 3, "1,3,5078,7"),
    (CAPABLE_TYPE_4, "Brand B", "Model B", "B1", "Tablet", 4, "5078"),
    (LEGACY_ONLY, "Brand C", "Model C", "C1", "Feature phone", 0, "1,3"),
]


def frame(spark, table, rows):
    return spark.createDataFrame(rows, DDL[table])


def traffic_row(batchno, msisdn, tac, rat, ul, dw, imsi="001010000000001"):
    return (batchno, msisdn, imsi, tac, rat, ul, dw)


def test_batch_range_keeps_whole_first_and_last_day(spark):
    rows = [
        traffic_row(202604302359, "1", CAPABLE_TYPE_3, 9, 1.0, 1.0),
        traffic_row(202605010000, "2", CAPABLE_TYPE_3, 9, 1.0, 1.0),
        traffic_row(202605312359, "3", CAPABLE_TYPE_3, 9, 1.0, 1.0),
        traffic_row(202606010000, "4", CAPABLE_TYPE_3, 9, 1.0, 1.0),
        traffic_row(202605150000, "5", CAPABLE_TYPE_3, 9, 1.0, 1.0, imsi="999990000000001"),
    ]
    kept = {r["msisdn"] for r in traffic.scoped_traffic(frame(spark, "traffic", rows)).collect()}
    assert kept == {"2", "3"}


def test_volume_floors_are_strict_and_per_radio(spark):
    day = 202605100800
    mib = 1048576.0
    rows = [
        traffic_row(day, "at_5g_floor", CAPABLE_TYPE_3, 9, 512.0, 512.0),
        traffic_row(day, "above_5g_floor", CAPABLE_TYPE_3, 9, 512.0, 513.0),
        traffic_row(day, "at_legacy_floor", CAPABLE_TYPE_3, 2, mib / 2, mib / 2),
        traffic_row(day, "above_legacy_floor", CAPABLE_TYPE_3, 2, mib / 2, mib / 2 + 1),
        traffic_row(day, "split_over_radios", CAPABLE_TYPE_3, 1, 0.3 * mib, 0.3 * mib),
        traffic_row(day, "split_over_radios", CAPABLE_TYPE_3, 2, 0.3 * mib, 0.3 * mib),
    ]
    daily = traffic.daily_totals(frame(spark, "traffic", rows))
    terminals = frame(spark, "terminals", TERMINALS)
    users_5g = {r["msisdn"] for r in traffic.traffic_5g(daily, terminals).collect()}
    legacy = {r["msisdn"] for r in traffic.legacy_traffic(daily, terminals).collect()}
    assert users_5g == {"above_5g_floor"}
    assert legacy == {"above_legacy_floor"}


def signalling_row(node, msisdn, tac, proc_type, dcnr, when=1779000000):
    return (node, msisdn, "001010000000001", tac + "1234567", "01", when, proc_type, dcnr, 0)


def test_handset_types_are_accepted_per_node(spark):
    rows = [
        signalling_row(1, "type3_node1", CAPABLE_TYPE_3, 100, 1),
        signalling_row(7, "type3_node7", CAPABLE_TYPE_3, 100, 1),
        signalling_row(1, "type4_node1", CAPABLE_TYPE_4, 100, 1),
        signalling_row(7, "type4_node7", CAPABLE_TYPE_4, 100, 1),
        signalling_row(1, "legacy_handset", LEGACY_ONLY, 100, 1),
    ]
    eligible = switch.eligible_signalling(frame(spark, "signalling", rows), frame(spark, "terminals", TERMINALS))
    assert {r["msisdn"] for r in eligible.collect()} == {"type3_node1", "type4_node7"}


def test_switch_evidence_counts(spark):
    rows = [
        signalling_row(1, "70000001", CAPABLE_TYPE_3, 100, 1),
        signalling_row(1, "70000001", CAPABLE_TYPE_3, 103, None),
        signalling_row(1, "70000001", CAPABLE_TYPE_3, 126, 0),
        signalling_row(1, "70000001", CAPABLE_TYPE_3, 110, 1),
    ]
    daily = switch.switch_daily(frame(spark, "signalling", rows), frame(spark, "terminals", TERMINALS)).collect()
    assert [(r["sum_on"], r["sum_off"], r["num"]) for r in daily] == [(2, 1, 4)]


def test_urban_flag_is_a_substring_match(spark):
    enriched = spark.createDataFrame(
        [("POSTPAID", "URBAN"), ("POSTPAID", "SUBURBAN"), ("POSTPAID", "RURAL"), ("POSTPAID", None),
         ("PREPAID", "URBAN")],
        "user_type string, layer3name string",
    )
    got = {r["layer3name_urban_flag"]: r["row_count"] for r in campaigns.urban_split(enriched).collect()}
    assert got == {"URBAN": 2, "NON_URBAN": 2}


def test_main_site_tie_takes_the_lowest_node_and_one_location(spark):
    site_traffic = spark.createDataFrame(
        [("70000001", 5, 100.0), ("70000001", 3, 100.0), ("70000001", 8, 99.0)],
        "msisdn string, ran_ne_id bigint, ran_total_mb double",
    )
    site_locs = spark.createDataFrame(
        [(3, "SITE3", "10.0.0.3", 2.0, 1.0, "North", "URBAN"),
         (3, "SITE3", "10.0.0.3", 1.0, 1.0, "North", "URBAN"),
         (5, "SITE5", "10.0.0.5", 1.0, 1.0, "South", "RURAL")],
        "ran_ne_id bigint, ne_name string, ne_ip string, xpos double, ypos double, layer2name string, "
        "layer3name string",
    )
    rows = sites.main_site(site_traffic, site_locs).collect()
    assert len(rows) == 1
    assert (rows[0]["ran_ne_id"], rows[0]["xpos"], rows[0]["max_ran_total_mb"]) == (3, 1.0, 100.0)


def test_legacy_volume_counts_once_per_catalogue_description(spark):
    gib = 1073741824.0
    terminals = TERMINALS + [(LEGACY_ONLY, "Brand C", "Model C bis", "C1", "Feature phone", 0, "1,3")]
    rows = [traffic_row(202605100800, "two_descriptions", LEGACY_ONLY, 6, 4 * gib, 4 * gib)]
    daily = traffic.daily_totals(frame(spark, "traffic", rows))
    legacy = traffic.legacy_traffic(daily, frame(spark, "terminals", terminals))
    assert legacy.count() == 2
    summary = traffic.legacy_summary(legacy).collect()
    assert len(summary) == 1
    assert summary[0]["total_ps_traffic_gb"] == 16.0
