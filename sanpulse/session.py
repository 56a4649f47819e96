"""Session settings and the shared work folder.

Jobs that write (samples, rollup tables, quarantines, stream checkpoints)
put their output under a fresh run folder inside the cluster's shared
checkpoint folder, `spark.checkpoint.dir`. Only a local session without
that setting gets a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

UTC = "UTC"
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = str(64 * 1024 * 1024)
SCAN_LIMIT = "spark.sql.files.maxPartitionBytes"
SCAN_BYTES = 16 * 1024 * 1024


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sanpulse") -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off, Arrow batches of at most 64 MiB."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config(ARROW_BATCH_LIMIT, ARROW_BATCH_BYTES)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All telemetry times are UTC; text formats and day routing follow the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Keep batches of large rows (archives) within a Python worker's memory, in sessions built elsewhere too."""
    spark.conf.set(ARROW_BATCH_LIMIT, ARROW_BATCH_BYTES)


def limit_scans(spark: SparkSession) -> None:
    """Keep what one task reads of a file small.

    A task that deals rows out to more than 200 others holds all that it reads in
    memory. Samples take about ten bytes each in a file, but almost 180 there.
    """
    spark.conf.set(SCAN_LIMIT, str(SCAN_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A local session without it gets a fresh folder; any other session must
    name a folder all executors share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="sanpulse-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


_SHIPPED_FLAG = "spark.sanpulse.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per SparkContext.

    Jobs that run Python on executors (archive expansion, stateful stream
    dedup) call this; it zips the installed package on the driver and hands
    it to `addPyFile`, the programmatic form of `--py-files`. Deployments that
    install the package on every executor can skip it.
    """
    if spark.sparkContext.getConf().get(_SHIPPED_FLAG, "") == "1" or spark.conf.get(_SHIPPED_FLAG, "") == "1":
        return
    package_dir = Path(__file__).resolve().parent
    staging = Path(tempfile.mkdtemp(prefix="sanpulse-pyfiles-"))
    archive = staging / "sanpulse.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package_dir.rglob("*.py")):
            zf.write(path, Path("sanpulse") / path.relative_to(package_dir))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set(_SHIPPED_FLAG, "1")
