"""Session settings shared by the jobs."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# So many narrow rows (one for each file, say) fit into the memory of every machine.
FEW_ROWS = 2_000_000


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lakeshore", driver_memory: str = "8g"
) -> SparkSession:
    """Create a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; skew handling splits hot keys (one station can hold a large share of
    all lines). Time zone is pinned to UTC so that timestamp_ntz values and dates
    never shift.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The cluster names it in ``spark.checkpoint.dir``. When it is unset (a local
    test session) a folder under the SQL warehouse is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        configured = os.path.join(_strip_scheme(spark.conf.get("spark.sql.warehouse.dir")), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, for one job that reads it several times, and keep it in
    the shared checkpoint folder until nothing refers to it any more."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """What runs inside deletes its shuffle files as soon as it ends, instead of when the
    driver collects its garbage. For results that are read back from where they are stored."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sent_if_few(df: DataFrame, count: int | None = None) -> DataFrame:
    """``df`` marked to be sent to all tasks of the next join, if it has at most
    ``FEW_ROWS`` rows. The other side is then not shuffled, whatever size Spark guesses
    for ``df``. Give ``count`` where counting would compute ``df``."""
    return F.broadcast(df) if (df.count() if count is None else count) <= FEW_ROWS else df


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write lake tables, manifests and stream state.

    ``spark.lakeshore.root`` wins; else a folder next to the checkpoints, which
    the cluster guarantees to be shared storage.
    """
    root = spark.conf.get("spark.lakeshore.root", None)
    if root:
        return root
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "lakeshore-work")


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
