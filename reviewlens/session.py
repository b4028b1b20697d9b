"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from reviewlens import __version__

# Settings every job in this package is written for. AQE re-plans joins from
# measured sizes and splits skewed partitions (one business can hold a large
# share of all reviews); UTC keeps calendar functions independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app_name: str = "reviewlens", cores: int | str = "*",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings; for tests and benchmarks."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder.

    This is the folder named by ``spark.checkpoint.dir``. When the session
    names none, the SQL warehouse folder (where the session keeps its managed
    tables) is used, and registered as checkpoint folder so that
    ``DataFrame.checkpoint`` works; on a cluster that folder may not be a local one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError("Set spark.checkpoint.dir to a folder that all machines of the cluster share")
        folder = warehouse.rstrip("/") + "/_reviewlens_checkpoints"
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, inputs: str) -> str:
    """A stable working folder for ``job`` over the inputs at ``inputs``.

    The same job over the same inputs, run by the same package version,
    always gets the same folder, so a rerun finds what an earlier run
    published (and stream checkpoints) and continues from it. Another package
    version gets its own folder: checkpoints and published sets of older plans
    are never resumed by newer ones.
    """
    tag = hashlib.sha1(inputs.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/reviewlens/v{__version__}/{tag}/{job}"
