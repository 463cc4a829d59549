"""Session helpers: time zone, adaptive execution and a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_SUBDIR = "tidewater-work"


def build_session(master: str = "local[*]", app: str = "tidewater", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the library expects.

    UTC session time, adaptive execution with skew-join splitting and
    partition coalescing, Arrow transfer for pandas-backed operators, and
    no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC session time and exact (ANSI) arithmetic.

    Timestamps are UTC throughout; integer overflow must raise, never wrap.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.ansi.enabled", "true").lower() != "true":
        spark.conf.set("spark.sql.ansi.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``.  When the setting is
    absent (a local session), the warehouse folder is used instead and
    registered as the checkpoint folder, so that ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + WORK_SUBDIR
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never repeats the work before this point.
    """
    path = fresh_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
