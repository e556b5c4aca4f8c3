"""Spark session settings the jobs rely on.

* UTC session time zone, so that dates decoded from epoch seconds and timestamps are stable.
* Adaptive query execution: partitions are coalesced after each shuffle, skewed join partitions are
  split, and a join side is broadcast only when its measured size is below the broadcast threshold
  (sort-merge join otherwise). The jobs therefore never hint a broadcast of a data-dependent table.
* ANSI mode stays on; divisions that may see a zero use ``try_divide``.
* No web UI.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "kpiforge",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``checkpoint_dir`` is used only when the cluster has not named one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled"):
        spark.conf.set(key, conf[key])
    if checkpoint_dir:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return configured or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def _jobs_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint folder the cluster names. Only a local-mode session
    without one gets a local temporary checkpoint folder, set as the session's own."""
    current = checkpoint_dir(spark)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: configure a shared folder for job output")
        current = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="kpiforge-checkpoints-"))
    return current.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for what one run of a job writes on its way."""
    return f"{_jobs_root(spark)}/kpiforge-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder a job keeps its results of an input folder in. It is the same in every run, so that a rerun
    replaces the results and a stream resumes where it stopped."""
    return f"{_jobs_root(spark)}/kpiforge-jobs/{job}-{uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip('/')).hex[:12]}"
