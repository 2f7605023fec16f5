"""Looking into folders through the file system that Spark uses, so that a path
means the same on a laptop and on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _open(spark, path)
    return fs.exists(where)


def entries(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    fs, where = _open(spark, folder)
    return sorted(st.getPath().getName() for st in fs.listStatus(where)) if fs.exists(where) else []


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading the rest."""
    fs, where = _open(spark, path)
    io = spark.sparkContext._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(fs.open(where), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file whole."""
    fs, where = _open(spark, path)
    stream = fs.open(where)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file that is there whole or not at all."""
    fs, where = _open(spark, path)
    if fs.exists(where):
        raise FileExistsError(path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(where.getParent(), f".{where.getName()}.draft")
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, where):
        raise OSError(f"could not put {path} in place")
