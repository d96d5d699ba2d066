"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any storage Spark can reach (local, HDFS, object stores) and
touch metadata only; data always moves through Spark readers and writers.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders in a folder, by name; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return sorted(f.getPath().toString() for f in fs.listStatus(p) if f.isDirectory()) if fs.exists(p) else []


def files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a folder; none if it doesn't exist."""
    fs, p = _fs_and_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isFile()) if fs.exists(p) else []


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Add a small file that readers see whole or not at all; an existing one is an error."""
    folder, name = path.rsplit("/", 1)
    unfinished = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_text(spark, unfinished, text)
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p) or not fs.rename(_fs_and_path(spark, unfinished)[1], p):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: names, sizes and modification times.

    The listing is read as a DataFrame of file metadata (``binaryFile`` without
    its content column, so no file is opened) and folded into one row by an
    order-free aggregate, so a folder of a million files costs one small job,
    not a loop on the driver.
    """
    h = hashlib.sha256()
    for path in sorted(paths):
        if not exists(spark, path):
            h.update(f"{path}:missing".encode())
            continue
        files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
        row = files.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("digest"),
            F.sum("length").alias("bytes"),
            F.max("modificationTime").alias("latest"),
        ).first()
        h.update(f"{path}:{row['n']}:{row['digest']}:{row['bytes']}:{row['latest']}".encode())
    return h.hexdigest()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
