"""Session settings and shared folders.

Jobs never assume a machine-local folder: lineage cuts and job artefacts go to the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a caller that owns the session
(a test, a local command line run) may set that folder, and only when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. AQE re-plans joins from measured sizes, coalesces small
# shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
}

WORK_DIR_CONF = "spark.claimlens.workDir"


def build_session(master: str | None = None, app_name: str = "claimlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings and the UI turned off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_code_by_value() -> None:
    """Let Python UDFs of this package run on workers where the package is not installed.

    Functions of ``claimlens`` used inside UDFs are pickled by value instead of by module
    reference, so executors only need PySpark, NumPy and pandas.
    """
    import claimlens
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(claimlens)
    except ValueError:
        pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without one (a test or a laptop run) gets a fresh folder of its own;
    on a cluster a missing setting is an error, since a machine-local folder is not shared.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return spark.sparkContext.getCheckpointDir() or path
    if spark.sparkContext.master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="claimlens-checkpoints-"))
    raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for lineage cuts")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is configured."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        spark.conf.set("spark.checkpoint.dir", fallback)
        path = fallback
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_dir(spark: SparkSession) -> str:
    """Folder for job artefacts (models, reports, snapshots) when the caller names none."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/claimlens"


def unique_subdir(base: str, name: str) -> str:
    """A fresh folder name under ``base`` for one run of one job."""
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts lineage and outlives lost executors."""
    path = unique_subdir(work_dir(df.sparkSession), name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
