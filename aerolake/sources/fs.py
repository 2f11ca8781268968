"""File-system calls through Hadoop's FileSystem API, so they work on any store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small file."""
    fs, p = _fs_and_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file that appears whole or not at all; False if the name is taken."""
    folder, name = path.rsplit("/", 1)
    staged = f"{folder}/.{name}-{uuid.uuid4().hex}"
    touch(spark, staged, text)
    fs, target = _fs_and_path(spark, path)
    if not fs.exists(target) and fs.rename(_fs_and_path(spark, staged)[1], target):
        return True
    delete(spark, staged)
    return False


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create (or replace) one file of a few tens of MB at most."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small file, such as a completion marker."""
    write_bytes(spark, path, text.encode("utf-8"))


def delete(spark: SparkSession, path: str) -> None:
    """Remove a path this library wrote in the same run (never user input)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
