"""Small files on the cluster's file system: locks, markers, snapshots."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it names it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the cluster file system (works for any Hadoop URI)."""
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def list_folders(spark: SparkSession, path: str, files: bool = False) -> list[str]:
    """Names of the folders in ``path``, or of its data files; none if it doesn't exist."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)
                  if s.isDirectory() != files and not (files and s.getPath().getName()[0] in "_."))


def create_exclusive(spark: SparkSession, path: str, content: str) -> bool:
    """Atomically create a small file; False if it already exists."""
    fs, jpath = file_system(spark, path)
    try:
        out = fs.create(jpath, False)
    except Exception as exc:  # the file system reports an existing file as an error
        if "exist" in str(exc).lower():
            return False
        raise
    out.write(bytearray(content.encode("utf-8")))
    out.close()
    return True


def overwrite_text_file(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file that this library owns: a lock's heartbeat, a progress marker."""
    fs, jpath = file_system(spark, path)
    out = fs.create(jpath, True)
    out.write(bytearray(content.encode("utf-8")))
    out.close()


def rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Put a file in the place of another: in one step on HDFS; a local disk lacks the file for a moment."""
    system, jtarget = file_system(spark, target)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    context = fs.FileContext.getFileContext(system.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.Path(source), jtarget, options)


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this library created itself (locks, staging output)."""
    fs, jpath = file_system(spark, path)
    fs.delete(jpath, True)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
