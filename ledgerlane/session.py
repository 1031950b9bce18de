"""Session settings and shared working folders.

Every job reads and prints times in UTC, so the session zone is pinned.
Streaming checkpoints, replay folders and lineage cuts live under the folder
the cluster names in ``spark.checkpoint.dir``; a fresh local folder is only
taken when the session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all transfer times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  In local mode with nothing set, a fresh folder is
    made and registered; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a shared folder before running streaming or report jobs"
        )
    root = tempfile.mkdtemp(prefix="ledgerlane-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package's code reach Python workers (stateful processors).

    Classes and functions of ``ledgerlane`` are pickled by value, so workers
    and the driver-side runner of a stateful processor need not have the
    package installed.
    """
    import ledgerlane
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(ledgerlane)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """The content of a small file in the Hadoop file system of ``path``; None if there is none."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    source = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(source.readAllBytes())
    finally:
        source.close()


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing plain file in its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: it spills to disk and is required by stateful processors."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


ARROW_BATCH_BYTES = 8 << 20


def bound_arrow_batches(spark: SparkSession) -> None:
    """Cap the bytes that Spark hands to a Python worker at once; a cap on records alone lets large ones fill its memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, str(min(ARROW_BATCH_BYTES, _plain_bytes(spark, spark.conf.get(key)))))


def _plain_bytes(spark: SparkSession, size: str) -> int:
    """A size setting such as ``64m`` as a number."""
    return spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists in its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
