"""Scanning the input tables by column name with explicit types.

Files may carry extra columns and may order columns differently from what a job expects,
so every scan binds columns by name, checks that the required ones exist before any data
is read, and casts them to a fixed schema.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wearwatch.sources.files import first_line, path_exists


class MissingColumns(ValueError):
    """Raised when a table lacks required columns; names every missing one."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(f"{table} is missing required columns: {', '.join(self.missing)}")


READINGS_SCHEMA = {
    "reading_id": "bigint",
    "timestamp": "timestamp",
    "device_id": "string",
    "sensor_type": "string",
    "value": "double",
}
READINGS_OPTIONAL = {"ingested_at": "timestamp"}

LABELS_SCHEMA = {"timestamp": "timestamp", "device_id": "string", "is_anomaly": "int"}

DEVICES_SCHEMA = {
    "device_id": "string",
    "rig_id": "bigint",
    "position": "int",
    "installed_at": "timestamp",
    "bearing_model": "string",
    "shaft_rpm": "int",
}

REQUESTS_SCHEMA = {"request_id": "bigint", "received_at": "timestamp", "payload": "string"}

MODEL_VERSIONS_SCHEMA = {
    "model_name": "string",
    "version": "string",
    "registered_at": "timestamp",
    "run_id": "string",
    "description": "string",
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of table ``name``: a CSV file or folder if the folder has no Parquet one."""
    base = f"{data_dir.rstrip('/')}/{name}"
    if not path_exists(spark, f"{base}.parquet") and path_exists(spark, f"{base}.csv"):
        return f"{base}.csv"
    return f"{base}.parquet"


#: Quotes inside a field are doubled, and fields may hold line breaks. An empty field is null
#: and a quoted empty one is empty text, which needs a null mark that no field has. Rows with
#: too few or too many fields fail the read.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0",
               "mode": "FAILFAST", "columnPruning": "false"}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one or more CSV files as text, bound by each file's own header line.

    Files may order their columns differently. Columns that not every file has are left out,
    so that a required one is missed when the table is bound. Of each file only the first line is
    read before the rows are needed.
    """
    files: dict[tuple, list[str]] = {}
    for file in map(unquote, spark.read.text(path).inputFiles()):
        first = first_line(spark, file)
        if first is not None:
            header = tuple(next(csv.reader([first.lstrip("\ufeff")])))
            files.setdefault(header, []).append(file)
    if not files:
        return spark.createDataFrame([], StructType([]))
    shared = [c for c in min(files) if all(c in header for header in files)]
    parts = [spark.read.schema(StructType([StructField(c, StringType()) for c in header]))
             .options(**CSV_OPTIONS).csv(paths).select(*(f"`{c}`" for c in shared))
             for header, paths in sorted(files.items())]
    return reduce(DataFrame.unionByName, parts)


def read_raw(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Open a table without imposing a schema; CSV files must have a header row.

    Without ``fmt`` the ending of the path decides; anything but .csv is Parquet.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_csv(spark, path)
    raise ValueError(f"unsupported format: {fmt}")


def missing_columns(df: DataFrame, required) -> list[str]:
    """Required column names that ``df`` lacks, in ascending order; exact-name match."""
    present = set(df.columns)
    return sorted(c for c in required if c not in present)


def typed(df: DataFrame, name: str, kind: str) -> Column:
    """Column ``name`` as ``kind``; text that cannot be read as such fails the job."""
    col = F.col(f"`{name}`")
    if kind == "string" or df.schema[name].dataType != StringType():
        return col.cast(kind).alias(name)
    value = col.try_cast(kind)
    problem = F.concat(F.lit(f"column {name} is no {kind}: "), col)
    return F.when(col.isNotNull() & value.isNull(), F.raise_error(problem)).otherwise(value).alias(name)


def bind_columns(df: DataFrame, schema: dict[str, str], table: str,
                 optional: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns by name and cast them; optional ones pass if present."""
    missing = missing_columns(df, schema)
    if missing:
        raise MissingColumns(table, missing)
    cols: list[Column] = [typed(df, c, t) for c, t in schema.items()]
    for c, t in (optional or {}).items():
        if c in df.columns:
            cols.append(typed(df, c, t))
    return df.select(*cols)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it the way missing values are skipped."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def scan_readings(spark: SparkSession, path: str, fmt: str | None = None,
                  keep_ingested_at: bool = False) -> DataFrame:
    """Readings bound by name: reading_id, timestamp, device_id, sensor_type, value.

    NaN values become NULL; +Infinity and negative values are kept, as are device and
    sensor names exactly as stored. ``keep_ingested_at`` keeps the arrival time, which the
    incremental feature jobs need.
    """
    df = bind_columns(read_raw(spark, path, fmt), READINGS_SCHEMA, "readings",
                      READINGS_OPTIONAL if keep_ingested_at else None)
    return df.withColumn("value", nan_to_null(F.col("value")))


def scan_labels(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Anomaly labels bound by name: timestamp, device_id, is_anomaly (nulls kept)."""
    return bind_columns(read_raw(spark, path, fmt), LABELS_SCHEMA, "anomaly_labels")


def scan_devices(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The bearing catalog, one row per device."""
    return bind_columns(read_raw(spark, path, fmt), DEVICES_SCHEMA, "devices")


def scan_requests(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scoring requests as received: request_id, received_at, payload (JSON text)."""
    return bind_columns(read_raw(spark, path, fmt), REQUESTS_SCHEMA, "score_requests")


def scan_model_versions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The model registry listing; versions are integers stored as text."""
    return bind_columns(read_raw(spark, path, fmt), MODEL_VERSIONS_SCHEMA, "model_versions")


class Tables:
    """Lazy access to the Parquet or CSV tables of one data folder, scanned by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.spark, self.data_dir, name)

    def readings(self, keep_ingested_at: bool = False) -> DataFrame:
        return scan_readings(self.spark, self.path("readings"),
                             keep_ingested_at=keep_ingested_at)

    def labels(self) -> DataFrame:
        return scan_labels(self.spark, self.path("anomaly_labels"))

    def devices(self) -> DataFrame:
        return scan_devices(self.spark, self.path("devices"))

    def requests(self) -> DataFrame:
        return scan_requests(self.spark, self.path("score_requests"))

    def model_versions(self) -> DataFrame:
        return scan_model_versions(self.spark, self.path("model_versions"))
