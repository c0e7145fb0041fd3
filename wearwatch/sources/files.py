"""Files shared by several jobs: small tables that many append to, and numbers that one may claim."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, hpath = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, which may be compressed; None if it is empty."""
    fs, hpath = file_system(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(hpath)
    data = fs.open(hpath)
    try:
        plain = codec.createInputStream(data) if codec else data
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        data.close()


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file unless it exists; of several callers at once only one gets True."""
    fs, hpath = file_system(spark, path)
    fs.mkdirs(hpath.getParent())
    try:
        if fs.getScheme() == "file":
            os.close(os.open(hpath.toUri().getPath(), os.O_CREAT | os.O_EXCL))
        else:
            fs.create(hpath, False).close()
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if not fs.exists(hpath):
            raise error
        return False


def claim_number(spark: SparkSession, folder: str, taken: list[int]) -> int:
    """A number above all in ``taken`` that no other job gets, noted as a file in ``folder``."""
    claimed = [int(name) for name in names_in(spark, folder) if name.isdigit()]
    number = max([0, *taken, *claimed]) + 1
    while not create_new(spark, f"{folder}/{number}"):
        number += 1
    return number


def append_rows(rows: DataFrame, table: str) -> None:
    """Add a few rows to a table as one file in a folder of its own, so writers never meet."""
    rows.coalesce(1).write.parquet(f"{table}/{uuid.uuid4().hex}")


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows added with :func:`append_rows`."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(table)
