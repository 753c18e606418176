"""Publishing folders exactly once, on any Hadoop-compatible file system.

A micro-batch can run twice (a retry after an executor or driver loss).  Its
output is written to a private staging folder and then renamed into place as
`<root>/batch_id=N`; a batch whose folder already exists is skipped.  Readers
of `<root>` see whole batches only, because Spark ignores folders whose names
start with `_`.  This relies on an atomic directory rename, which HDFS and
local file systems give; object stores need a transactional table format.
"""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder to a path that doesn't exist yet; False when another writer made it first.

    `FileSystem.rename` would move the folder into an existing target and
    report success; `FileContext.rename` refuses.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    hadoop = jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(s, d, gateway.new_array(getattr(hadoop, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    return True


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The highest batch id published under `root` (below `before`, if given); None without any."""
    fs, p = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    ids = [int(found[1]) for name in names if (found := re.fullmatch(r"batch_id=(-?\d+)", name))]
    return max((i for i in ids if before is None or i < before), default=None)


def publish_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> bool:
    """Write `df` as batch `batch_id` under `root` once; returns False if it was already there."""
    spark = df.sparkSession
    target = batch_path(root, batch_id)
    if exists(spark, target):
        return False
    staging = f"{root.rstrip('/')}/_staging/batch_id={batch_id}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(staging)
    if not rename(spark, staging, target):
        delete_own(spark, staging)  # another attempt published first
        return False
    return True


def read_published(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All published batches under `root` (with a batch_id column), or no rows when none exist."""
    full = StructType(list(schema.fields) + [f for f in _batch_field() if f.name not in schema.fieldNames()])
    if not exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).format(fmt).load(root)


def _batch_field():
    from pyspark.sql.types import LongType, StructField

    return [StructField("batch_id", LongType())]


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Write a new version of a table and switch to it with one rename.

    Versions live under `<table_dir>/v=<n>`; the highest complete version is
    current.  Returns the path of the version written.
    """
    spark = df.sparkSession
    version = current_version(spark, table_dir) + 1
    staging = f"{table_dir.rstrip('/')}/_staging/v={version}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    target = f"{table_dir.rstrip('/')}/v={version}"
    if not rename(spark, staging, target):
        delete_own(spark, staging)
        raise RuntimeError(f"version {version} of {table_dir} was written concurrently")
    return target


def current_version(spark: SparkSession, table_dir: str) -> int:
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return 0
    best = 0
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit():
            best = max(best, int(name[2:]))
    return best


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={current_version(spark, table_dir)}")
