"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed join partitions at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "newsloom",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_DEFAULTS,
                       "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local session
    without the setting gets a fresh folder of its own, which is then registered
    as the checkpoint folder so ``DataFrame.checkpoint()`` uses it too. An
    already registered checkpoint folder is left as it is.
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _ROOTS:
        return _ROOTS[key]
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        root = current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="newsloom-")
    if not current:
        sc.setCheckpointDir(root)
    _ROOTS[key] = root
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/newsloom/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the checkpoint root and read it back.

    Unlike after a checkpoint, Spark then knows the table's size when it plans a join.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[int] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    When the package is not installed on the cluster, it is zipped once per
    session into the checkpoint root and added with ``addPyFile``, as
    ``--py-files`` would.
    """
    import importlib.util
    import shutil

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    _SHIPPED.add(key)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(package_dir) or importlib.util.find_spec("newsloom") is None:
        return
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    folder = (os.path.join(local_root, f"code-{uuid.uuid4().hex[:12]}") if "://" not in local_root
              else tempfile.mkdtemp(prefix="newsloom-code-"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "newsloom")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir), base_dir="newsloom")
    spark.sparkContext.addPyFile(archive)
