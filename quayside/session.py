"""Session-level helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. AQE re-plans shuffles at run time
#: (coalescing small partitions, splitting skewed ones) and turns a join side
#: into a broadcast only when its measured size is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rebalanced writes split a hot folder once it passes this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    # Scan splits of about one shuffle partition's worth of input.
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> dict[str, str]:
    """Set each recommended setting that the session leaves at its default; returns what was set."""
    applied = {}
    for key, value in RECOMMENDED_CONF.items():
        if not spark.conf.isModifiable(key):
            continue
        if spark.sparkContext.getConf().contains(key):
            continue
        spark.conf.set(key, value)
        applied[key] = value
    return applied


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, object
    store). When it is unset and Spark runs in local mode, a fresh local folder
    is created and registered; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="quayside-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file at ``path`` on any file system Spark can reach (local, HDFS, object store)."""
    if is_local_fs(path):
        folder = os.path.dirname(local_path(path))
        os.makedirs(folder, exist_ok=True)
        with open(local_path(path), "wb") as fh:
            fh.write(data)
        return
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Contents of a small file, or None when it does not exist."""
    if is_local_fs(path):
        if not os.path.exists(local_path(path)):
            return None
        with open(local_path(path), "rb") as fh:
            return fh.read()
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        chunks = []
        buf = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.byte, 65536)
        while True:
            n = stream.read(buf)
            if n <= 0:
                break
            chunks.append(bytes(buf[:n]))
        return b"".join(chunks)
    finally:
        stream.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Python stages (``mapInPandas``, ``applyInPandas``) pickle functions of this
    package by reference, so the executors must be able to import it. The
    package is zipped once per application into the shared checkpoint folder
    and added with ``addPyFile``.
    """
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, names in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for n in names:
                if n.endswith((".py", ".sql")):
                    full = os.path.join(base, n)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = f"{checkpoint_root(spark).rstrip('/')}/_packages/quayside-{uuid.uuid4().hex}.zip"
    write_bytes(spark, archive, buf.getvalue())
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
