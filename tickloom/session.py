"""Session helpers: a tuned local session for tests and tools, the shared work
folder every job that writes uses, and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: a UTC session clock (timestamps are naive UTC),
# adaptive execution for runtime join and skew decisions, Arrow for pandas
# transfer and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SHIPPED: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tickloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run NumPy kernels in ``mapInArrow`` or ``applyInPandas`` call this;
    executors may start in any folder, so the package goes out as a zip.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import tickloom

    pkg_dir = os.path.dirname(os.path.abspath(tickloom.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tickloom-pkg-"), "tickloom.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    # One BLAS thread per Python worker: Spark already runs one task per core.
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        sc.environment.setdefault(var, "1")
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh private folder, so a
    cluster job never writes to a machine-local path.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="tickloom-ckpt-")
        sc.setCheckpointDir(local_dir)
        return local_dir
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickloom/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table under the shared root, and read from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
