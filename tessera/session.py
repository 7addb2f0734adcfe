"""Session settings and the shared work folder.

Intermediate tables that cut lineage, streaming checkpoints and job scratch
output live under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage, so they survive the loss of an executor).  The library
reads that setting and never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit large rows (an image, the 100 patches of one image, or a
# long text) beside narrow ones: Arrow batches end at 4 MB or 4096 rows, and
# Parquet reader batches hold 256 rows, or a single one where columns are nested,
# since 256 photographs as doubles fill gigabytes; AQE coalesces small shuffles and
# splits skewed ones; the session time zone is UTC.  Parquet files are compressed by
# Zstandard in pages of 4 MB, which hold the overlapping patches of an image together;
# Snappy saves next to nothing on them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.page.size": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    # Pixel work is CPU-bound in Python workers: keep small shuffle outputs
    # spread over the cores instead of coalescing them into one task.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Streaming state (seen line keys, running counts) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raise if it is unset."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for "
                           "intermediate tables and streaming checkpoints")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers of the session, once.

    The package's modules are zipped on the driver and added with
    ``addPyFile``, which Spark distributes; when the package is already on
    the workers (installed, or submitted with ``--py-files``) this is
    redundant but harmless.
    """
    import os
    import tempfile
    import zipfile

    import tessera

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    base = os.path.dirname(os.path.abspath(tessera.__file__))
    if not os.path.isdir(base):
        _SHIPPED.add(key)
        return
    folder = tempfile.mkdtemp(prefix="tessera-package-")
    path = os.path.join(folder, "tessera.zip")
    root = os.path.dirname(base)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, names in os.walk(base):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    _SHIPPED.add(key)
