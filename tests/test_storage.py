"""Results that survive reruns, stops, part files and awkward text."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiforge.operators.quantiles import exact_percentiles
from kpiforge.sources.sinks import export_csv, read_csv_as_text, replace_table
from kpiforge.sources.tables import Tables
from kpiforge.streaming import upsert
from kpiforge.telecom import jobs, loads


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"kpiforge-{prefix}-")


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_csv_keeps_text_as_it_is(spark):
    # made-up texts that CSV files tend to change
    texts = [" outer blanks ", "", None, 'a "quoted" word', "two\nlines", "comma, and ; more", "back\\slash"]
    folder = fresh("csv")
    export_csv(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "n string, t string").coalesce(1), folder)
    back = {r["n"]: r["t"] for r in read_csv_as_text(spark, folder, ["n", "t"]).collect()}
    assert [back[str(i)] for i in range(len(texts))] == texts


def test_stage_table_over_leftover_files(spark):
    name = "kpiforge_leftover_stage"
    replace_table(spark.range(5).toDF("a"), name)
    spark.sql(f"DROP TABLE {name}")  # the catalog entry goes, the files stay
    assert [r["b"] for r in replace_table(spark.range(2).toDF("b"), name).orderBy("b").collect()] == [0, 1]


def test_description_shows_undeclared_columns(spark, sf0001):
    folder = fresh("described")
    Tables(spark, sf0001)["traffic"].withColumn("extra", F.lit(1)).write.parquet(f"{folder}/traffic.parquet")
    assert [r["col_name"] for r in jobs.table_describe(spark, folder).collect()][-1] == "extra"


def test_percentiles_of_a_stored_table(spark):
    folder = fresh("percentiles")
    spark.range(400_000).select((F.xxhash64("id") % 1_000_003).cast("double").alias("v")).write.parquet(f"{folder}/t")
    stored = spark.read.parquet(f"{folder}/t")
    expected = stored.agg(F.percentile("v", F.array(F.lit(0.85), F.lit(0.9), F.lit(0.95)))).first()[0]
    assert list(exact_percentiles(stored, "v", [0.85, 0.9, 0.95]).first()) == pytest.approx(expected)


@pytest.mark.parametrize("job,batch", [("tel_daily_traffic_stream", "tel_daily_traffic"), ("tel_switch_daily_stream", "tel_switch_daily")])
def test_streams_read_tables_of_part_files(spark, sf001, job, batch):
    folder = fresh("parts")
    for name in ("traffic", "signalling", "terminals"):
        Tables(spark, sf001)[name].repartition(3).write.parquet(f"{folder}/{name}.parquet")
    rounded = lambda df: df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    expected = rounded(getattr(jobs, batch)(spark, folder))
    first = rounded(getattr(jobs, job)(spark, folder))
    assert same(first.select(*expected.columns), expected)
    assert same(rounded(getattr(jobs, job)(spark, folder)), first)  # a second run resumes and changes nothing


def test_upsert_resumes_from_a_complete_staging_folder(spark, monkeypatch):
    root = fresh("upsert")
    schema = "day date, k string, v long"
    rows = lambda *r: spark.createDataFrame(r, "day string, k string, v long").withColumn("day", F.to_date("day"))
    put = lambda df, n: upsert.upsert_partitions(df, f"{root}/t", schema, ["day", "k"], "day", f"{root}/staging-{n}")
    put(rows(("2026-05-01", "a", 1), ("2026-05-01", "b", 1)), 0)

    def stop(*_):
        # The day's old rows are gone and the new ones are not there yet.
        rows(("2026-05-01", "b", 2)).write.mode("overwrite").partitionBy("day").parquet(f"{root}/t")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "write_partitioned", stop)
        with pytest.raises(RuntimeError):
            put(rows(("2026-05-01", "b", 2)), 1)
    put(rows(("2026-05-01", "b", 2)), 1)
    table = spark.read.schema(schema).parquet(f"{root}/t")
    assert sorted((r["k"], r["v"]) for r in table.collect()) == [("a", 1), ("b", 2)]


def test_quarantine_keeps_each_delivery(spark):
    # made-up records, one with a malformed batch number
    columns = "batchno long, msisdn string, imsi string, tac string, rat long, l4_ul_throughput double, l4_dw_throughput double"
    record = lambda batch: (batch, "70000001", "00101", "35000001", 6, 1.0, 2.0)
    good, bad = (spark.createDataFrame([record(b)], columns) for b in (202605150000, 20260515))
    root = fresh("quarantine")
    load = lambda df, delivery: loads.load_traffic_batches(df, f"{root}/daily", f"{root}/rejected", delivery)
    load(good.union(bad), "one")
    load(good.union(bad), "two")
    assert loads.read_quarantine(spark, f"{root}/rejected").count() == 2
    load(good, "two")
    assert [r["load_id"] for r in loads.read_quarantine(spark, f"{root}/rejected").collect()] == ["one"]


def test_campaign_job_writes_its_file(spark, sf001):
    listed = jobs.tel_postpaid_campaign(spark, sf001)
    folder = os.path.dirname(listed.inputFiles()[0].removeprefix("file://").removeprefix("file:"))
    lines = [open(os.path.join(folder, "..", "csv", f)).readline() for f in os.listdir(f"{folder}/../csv") if f.endswith(".csv")]
    assert lines and all(line.startswith("msisdn,last_tac") for line in lines)
