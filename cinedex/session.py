"""Session helpers: shared scratch space and table loading.

Jobs that cut lineage or publish intermediate tables write below the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster).  Only a
local session with no such setting gets a fresh temporary folder, so tests and
laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).  When both are
    unset, a local-mode session gets a new temporary folder; a cluster session fails,
    because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running cinedex jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="cinedex-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/cinedex/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Small inputs (one file, one row group) otherwise run row-heavy Python or text work
    in a single task.  Inputs with at least as many partitions as cores are unchanged,
    so large tables are never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the scratch area and read it back.

    Cuts lineage (a lost executor recomputes from the written table, not from the
    sources) and lets later stages reuse the result without recomputing it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local-mode Python workers (once per application).

    Python-side operators pickle functions by module, and a local worker started from
    another directory would not find the package, so it is zipped into the checkpoint
    folder and added with ``addPyFile``.  On a cluster the package ships with the job
    (``--py-files`` or the executor image) and nothing is done here.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not (sc.master or "").startswith("local"):
        return
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    folder = os.path.join(local_root, "cinedex", f"pyfiles-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "cinedex.zip")
    pkg = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for here, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".txt", ".sql")):
                    full = os.path.join(here, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
