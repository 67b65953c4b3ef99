"""Where jobs write: versioned tables under a shared work folder.

Jobs that change a table write a new version instead of overwriting the input, so readers of the
current version never see a half-written table. The work folder is the cluster's shared
checkpoint folder (``spark.checkpoint.dir``); only a local session without one gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def base_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="outletlens-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def filesystem(path: str):
    """(pyarrow file system, path inside it) for file access inside tasks.

    Spark's own names for a store are mapped to pyarrow's: ``s3a://`` to ``s3://``, and ``dbfs:/`` to its
    mount under ``/dbfs``. A scheme pyarrow doesn't know raises ``ValueError`` naming the path.
    """
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if path.startswith("dbfs:/"):
        return fs.LocalFileSystem(), "/dbfs/" + path.removeprefix("dbfs:").lstrip("/")
    if "://" in path:
        try:
            return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
        except OSError as exc:
            raise ValueError(f"files can't be written from tasks to {path}: {exc}") from exc
    return fs.LocalFileSystem(), os.path.abspath(path)


def _hadoop(path: str):
    """(Spark's file system, path object): reaches every store that Spark itself can read."""
    context = SparkSession.active().sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def path_exists(path: str) -> bool:
    store, target = _hadoop(path)
    return store.exists(target)


def claim(path: str) -> bool:
    """Create an empty file; False if it was there already, also when several processes ask at once."""
    store, target = _hadoop(path)
    try:
        return store.createNewFile(target)
    except Py4JJavaError as exc:  # some stores raise instead
        if store.exists(target):
            return False
        raise exc


def list_dir(path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    store, target = _hadoop(path)
    return [status.getPath().getName() for status in store.listStatus(target)] if store.exists(target) else []


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the shared folder; whoever writes first creates it."""
    return f"{base_dir(spark)}/outletlens/{job}/{uuid.uuid4().hex}"


_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",  # once the table is there, its shuffle files only take up disk
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",  # long rows go to Python fewer at a time
}

_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: a lost executor costs no recomputation of what came before, and every reader sees
    the same rows. The files are this run's own and go when the Spark application ends, or with :func:`discard`.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/rows"
    before = {key: spark.conf.get(key) for key in _WHILE_WRITING}
    try:
        for key, value in _WHILE_WRITING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    store, target = _hadoop(path)
    store.deleteOnExit(target)
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`scratch_table` returned; nothing may read it or what is made of it later."""
    store, target = _hadoop(_scratch_paths.pop(table))
    store.delete(target, True)


def write_version(df: DataFrame, path: str, version: int, uploaded_at: bool = True, replace: bool = False) -> DataFrame:
    """Write ``df`` as folder ``version=<version>`` of the table at ``path``; returns it read back.

    Each version folder gets its own ``_SUCCESS`` marker, so readers and resumed jobs can tell
    finished versions from unfinished ones. An existing version is never overwritten unless
    ``replace`` is set, which only a job re-running its own unfinished batch does.
    """
    spark = df.sparkSession
    out = df.drop("version")
    if uploaded_at and "uploaded_at" not in df.columns:
        out = out.withColumn("uploaded_at", F.current_timestamp())
    out.write.mode("overwrite" if replace else "errorifexists").parquet(f"{path}/version={version}")
    return read_version(spark, path, version)


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of a versioned table, read with that version's own schema."""
    df = spark.read.parquet(f"{path}/version={version}")
    return df.withColumn("version", F.lit(version).cast("bigint"))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write a new table and read it back (cuts the lineage of what follows); never overwrites."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
