"""Session helpers: where jobs write their tables, and how they read inputs.

Every job writes under one *work root*.  It is the session setting
``recordflow.work.dir`` when present, otherwise a folder inside the shared
checkpoint directory the cluster names in ``spark.checkpoint.dir``.  On a local
session with neither setting, a fresh folder under the system temp dir is used
(that is what tests do); on a cluster that is an error, because a machine-local
folder would not be visible to the executors.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "recordflow.work.dir"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared checkpoint folder of the session, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="recordflow-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/") + "/recordflow-work"
    spark.conf.set(WORK_DIR_CONF, root)
    return root


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder for one job's outputs over one input folder (stable across calls)."""
    tag = hashlib.md5(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/{tag}/{job}"


def run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Folder unique to this run of a job, for outputs that must start empty."""
    return f"{job_dir(spark, data_dir, job)}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_table_in_order(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without redistributing it, keeping the stored row order."""
    return spark.read.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table, which cuts the lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession, kind: str) -> str:
    """Path of a folder in the shared checkpoint folder that nothing else uses."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"
    if (written := _written.get()) is not None:
        written.append(path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    Survives lost executors like a checkpoint; being columnar with a known size, it is read
    only in part where few columns are needed, and broadcast where it is small.
    """
    return write_parquet(df, new_folder(df.sparkSession, "table"))


@contextmanager
def released_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the folders that :func:`new_folder` named inside it."""
    token = _written.set([])
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        for path in _written.get():
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _written.reset(token)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless there is one of that name; tells whether it was written."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(file):
        return False
    try:
        out = fs.create(file, False)
    except Py4JJavaError:
        if fs.exists(file):
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def read_files(spark: SparkSession, folder: str) -> list[str]:
    """Texts of the small files in a folder, by file name; none if there is no folder."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    texts = []
    for file in sorted((f.getPath() for f in fs.listStatus(path)), key=lambda p: p.getName()):
        stream = fs.open(file)
        texts.append(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
    return texts


def publish_version(spark: SparkSession, staging: str, root: str) -> str:
    """Move a finished folder to a new version under ``root`` and return its path.

    Versions are named by time, so the latest sorts last; readers never see half a version.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not publish {staging} as {target}")
    return str(target)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version under ``root``, if there is any."""
    if not path_exists(spark, root):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return max((str(f.getPath()) for f in found if f.getPath().getName().startswith("v")), default=None)
