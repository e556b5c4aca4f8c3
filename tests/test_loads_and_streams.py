import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiforge.sources.sinks import describe_table, export_csv, read_csv_as_text, replace_table
from kpiforge.sources.tables import Tables
from kpiforge.streaming.segmentation_streams import update_daily_traffic, update_switch_daily
from kpiforge.telecom import base, jobs, loads, switch, traffic
from kpiforge.telecom.config import EXPORT_LAYOUT
from reference_check import assert_same_rows, duckdb_rows


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"kpiforge-{prefix}-")


def test_traffic_load_quarantine_and_rerun(spark, odd):
    t = Tables(spark, odd)
    root = fresh("traffic-load")
    table, quarantine = f"{root}/daily", f"{root}/quarantine"
    first = loads.load_traffic_batches(t["traffic"], table, quarantine)
    assert_same_rows(first, odd, jobs.TRAFFIC_BATCH_LOAD_SQL)
    rejected = loads.read_quarantine(spark, quarantine)
    n_rejected = rejected.count()
    assert first.count() + n_rejected == t["traffic"].count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    # loading the same input again replaces the same partitions: no duplicates
    again = loads.load_traffic_batches(t["traffic"], table, quarantine)
    assert_same_rows(again, odd, jobs.TRAFFIC_BATCH_LOAD_SQL)
    assert loads.read_quarantine(spark, quarantine).count() == n_rejected
    assert any(name.startswith("day=") for name in os.listdir(table))


def test_traffic_rejection_reasons(spark):
    # made-up records with malformed batch numbers and a missing number
    rows = [
        (202605150000, "70000001"), (20260515, "70000002"), (202602300000, "70000003"),
        (202605150000, None), (2026051500001, "70000004"),
    ]
    df = spark.createDataFrame(
        [(b, m, "00101", "35000001", 6, 1.0, 2.0) for b, m in rows],
        "batchno bigint, msisdn string, imsi string, tac string, rat bigint, "
        "l4_ul_throughput double, l4_dw_throughput double",
    )
    valid, rejected = loads.split_traffic(df)
    assert [r["msisdn"] for r in valid.collect()] == ["70000001"]
    reasons = {r["batchno"]: r["reason"] for r in rejected.collect()}
    assert reasons[20260515] == "batchno not 12 digits"
    assert reasons[202602300000] == "batchno not a calendar date"
    assert reasons[2026051500001] == "batchno not 12 digits"


def test_signalling_family_load(spark, odd):
    root = fresh("signalling-load")
    out = loads.load_signalling_family(Tables(spark, odd)["signalling"], f"{root}/sig")
    assert_same_rows(out, odd, jobs.SIGNALLING_FAMILY_SQL)
    n = out.count()
    assert sorted(os.listdir(f"{root}/sig"))[0].startswith("node=")
    again = loads.load_signalling_family(Tables(spark, odd)["signalling"], f"{root}/sig")
    assert again.count() == n


def test_app_usage_family_load(spark, odd):
    root = fresh("app-load")
    out = loads.load_app_usage_family(Tables(spark, odd)["app_usage"], f"{root}/usage")
    assert_same_rows(out, odd, jobs.APP_USAGE_FAMILY_SQL)


def test_stage_table_replaced_not_merged(spark, odd):
    name = "kpiforge_test_stage"
    spark.range(5).write.mode("overwrite").saveAsTable(name)
    crm = Tables(spark, odd)["crm"]
    replace_table(base.plan_split(crm), name)
    out = replace_table(base.plan_split(crm), name)
    assert out.columns == ["msisdn", "tipo", "card"]
    assert_same_rows(out, odd, base.PLAN_SPLIT_SQL)


def test_csv_export_round_trip(spark, sf001):
    s = jobs.Segmentation(spark, sf001)
    root = fresh("export")
    back = jobs.export_campaign_lists(s, root)
    back = jobs.export_campaign_lists(s, root)
    assert back.columns == ["list_name", *EXPORT_LAYOUT]
    for list_name, df in (("postpaid", s.postpaid_campaign), ("prepaid", s.prepaid_campaign)):
        written = back.where(F.col("list_name") == list_name).drop("list_name")
        assert written.count() == df.count()
        expected = {r["msisdn"]: r for r in df.collect()}
        for row in written.collect():
            original = expected[row["msisdn"]]
            for c in EXPORT_LAYOUT:
                if original[c] is None:
                    assert row[c] is None
                elif isinstance(original[c], float):
                    assert "E" not in row[c] and float(row[c]) == original[c]
                else:
                    assert row[c] == str(original[c])
    headers = [open(os.path.join(root, "postpaid", f)).readline().strip()
               for f in os.listdir(os.path.join(root, "postpaid")) if f.endswith(".csv")]
    assert headers and all(h == ",".join(EXPORT_LAYOUT) for h in headers)


def test_plain_text_has_no_exponent(spark):
    df = spark.createDataFrame([(0.00009765625, 15.0, 123456789.5, None)], "a double, b double, c double, d double")
    root = fresh("plain")
    export_csv(df, root)
    row = read_csv_as_text(spark, root, ["a", "b", "c", "d"]).collect()[0]
    assert (row["a"], row["b"], row["c"], row["d"]) == ("0.00009765625", "15.0", "123456789.5", None)


def test_describe_and_preview(spark, sf001):
    t = Tables(spark, sf001)["traffic"]
    rows = describe_table(t).collect()
    assert [(r["position"], r["col_name"], r["data_type"]) for r in rows] == [
        (1, "batchno", "bigint"), (2, "msisdn", "string"), (3, "imsi", "string"), (4, "tac", "string"),
        (5, "rat", "bigint"), (6, "l4_ul_throughput", "double"), (7, "l4_dw_throughput", "double"),
    ]
    preview = jobs.preview_rows(spark, sf001)
    assert preview.count() == 20
    assert preview.exceptAll(t).count() == 0


def split_into_files(spark, df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` Parquet files, each a slice of ``order_col`` ranks, returned in order."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_in(paths, source):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"{os.path.basename(p)}-{f}"))


@pytest.mark.parametrize("kind", ["traffic", "switch"])
def test_stream_restart_out_of_order_and_late(spark, sf001, kind):
    t = Tables(spark, sf001)
    root = fresh(f"stream-{kind}")
    pieces_dir, source = f"{root}/pieces", f"{root}/source"
    os.makedirs(source)
    raw = t["traffic"] if kind == "traffic" else t["signalling"]
    # shuffle record order so batches arrive out of time order; the last pieces are days late
    paths = split_into_files(spark, raw, pieces_dir, 5, F.xxhash64(*raw.columns))
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"

    def run():
        if kind == "traffic":
            return update_daily_traffic(spark, source, t["terminals"], table, checkpoint, max_files_per_trigger=1)
        return update_switch_daily(spark, source, t["terminals"], table, checkpoint, max_files_per_trigger=1)

    move_in(paths[:2], source)
    run()
    move_in(paths[2:4], source)
    run()
    run()
    move_in(paths[4:], source)
    result = run()
    sql = traffic.DAILY_TRAFFIC_SQL if kind == "traffic" else switch.SWITCH_DAILY_SQL
    assert_same_rows(result, sf001, sql)


def test_registered_stream_jobs(spark, sf001):
    assert_same_rows(jobs.tel_daily_traffic_stream(spark, sf001), sf001, traffic.DAILY_TRAFFIC_SQL)
    assert_same_rows(jobs.tel_switch_daily_stream(spark, sf001), sf001, switch.SWITCH_DAILY_SQL)


def test_table_describe_matches_duckdb(spark, sf001):
    cols, rows = duckdb_rows(sf001, jobs.TABLE_DESCRIBE_SQL)
    got = [tuple(r) for r in jobs.table_describe(spark, sf001).collect()]
    assert got == [tuple(r) for r in rows]
