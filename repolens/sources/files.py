"""File-system steps of a release through Hadoop's FileSystem API.

These are metadata operations on the driver (rename, list, existence), so they work the same
on local disks, HDFS and object stores.  Data never passes through the driver here.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size_of(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen())


def has_partitions(spark: SparkSession, folder: str, column: str) -> bool:
    """Whether ``folder`` is a table that has partitions by ``column``."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{column}=*")
    return bool(fs.globStatus(p))


def partitions(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Values of the partitions by ``column`` in ``folder``, as in the folder names."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/{column}=*")
    return sorted(str(s.getPath().getName()).split("=", 1)[1] for s in fs.globStatus(p) or [])


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole or not at all; returns False when it exists already.

    The text goes to a file of another name first.  Renaming that one fails if ``path`` exists.
    """
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    folder, name = path.rsplit("/", 1)
    fs, draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    target = fs.makeQualified(hadoop.Path(path))
    context = hadoop.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), target, sc._gateway.new_array(hadoop.Options.Rename, 0))
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the files directly inside ``folder`` ending in ``suffix``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(p)
                  if s.isFile() and str(s.getPath().getName()).endswith(suffix))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging parts of a single-file write)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_single_file(df, folder: str, name: str, fmt: str, options: dict | None = None) -> str:
    """Write ``df`` (one partition) as the single file ``folder/name``.

    Spark writes a part file into a staging folder made for this write; the part file is then
    moved into place and the staging folder removed.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{name}"
    writer = df.write.mode("overwrite").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(staging)
    parts = [p for p in list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
    target = f"{folder.rstrip('/')}/{name}"
    if exists(spark, target):
        raise FileExistsError(target)
    rename(spark, parts[0], target)
    delete_own(spark, staging)
    return target
