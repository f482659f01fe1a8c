"""Session helpers: table loading and reliable storage for cutting lineage."""

from __future__ import annotations

import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a local-mode session with neither set gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="twinscan-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a written table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as its own type."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint folder and read it back.

    Used where a result feeds several later steps: the written table survives
    lost executors and keeps later plans short. It is deleted when the
    application ends, or earlier by ``discard``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    fs, jvm_path = file_system(spark, path)
    fs.deleteOnExit(jvm_path)
    written = spark.read.parquet(path)
    _WRITTEN[written] = path
    return written


#: Tables written by materialize that discard may delete.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(df: DataFrame) -> None:
    """Delete the table that ``materialize`` returned as ``df``; nothing may
    read it any more."""
    fs, jvm_path = file_system(df.sparkSession, _WRITTEN.pop(df))
    fs.delete(jvm_path, True)


def python_parallelism(spark: SparkSession) -> int:
    """Partitions for Python-heavy steps: the configured shuffle partitions,
    and at least two per core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over ``python_parallelism`` partitions.

    Adaptive execution merges small shuffle outputs into few partitions,
    which would leave per-row Python work (hashing every token) to one or two
    tasks; an explicit partition count is kept as given."""
    ship_package(df.sparkSession)
    return df.repartition(python_parallelism(df.sparkSession))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``twinscan`` importable in the executors' Python workers.

    Arrow tasks run functions of this package; unless it is installed on every
    executor, a zip of it is added with ``addPyFile`` once per application.
    The zip is written under the shared checkpoint folder."""
    import io
    import zipfile

    import twinscan

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(twinscan.__file__))
    if not os.path.isdir(pkg_dir):
        _SHIPPED.add(app)
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(pkg_dir)
        for root, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    target = os.path.join(scratch_path(spark, "package"), "twinscan.zip")
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
