"""Data contracts, the contract report and validated publishing."""

import datetime as dt

import pytest

from tests.support import compare_frames, compare_with_sql
from wearwatch.plans import validation
from wearwatch.sources.tables import MissingColumns, scan_readings

R_SCHEMA = "reading_id long, timestamp timestamp, device_id string, sensor_type string, value double"
L_SCHEMA = "timestamp timestamp, device_id string, is_anomaly int"
T0 = dt.datetime(2031, 1, 2)


def readings(spark, n, values=None):
    rows = [(i, T0 + dt.timedelta(minutes=i), "R0000001-B1", "vibration",
             (values[i] if values and i < len(values) else 0.1)) for i in range(n)]
    return spark.createDataFrame(rows, R_SCHEMA)


def labels_for(spark, n, positives):
    rows = [(T0 + dt.timedelta(minutes=i), "R0000001-B1", 1 if i < positives else 0)
            for i in range(n)]
    return spark.createDataFrame(rows, L_SCHEMA)


def test_scan_fails_on_a_missing_column(spark, scratch):
    readings(spark, 3).drop("device_id").write.parquet(f"{scratch}/r")
    with pytest.raises(MissingColumns, match="device_id"):
        scan_readings(spark, f"{scratch}/r")


@pytest.mark.parametrize("name", ["contract_row_count", "contract_values",
                                  "contract_anomaly_rate", "contract_orphan_labels",
                                  "scan_readings", "scan_labels", "arrival_delay_profile",
                                  "redelivery_audit"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_contracts_match_oracle(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    sql = getattr(validation, name.upper() + "_SQL")
    assert compare_with_sql(getattr(validation, name)(spark, data_dir), sql, data_dir) == []


def test_report_on_the_tables(spark, small_dir):
    report = validation.contract_report(spark, small_dir).collect()
    assert report[0].rule == "contract_reading_columns" and report[0].passed
    assert report[-1].passed is False
    assert report[1].observed == spark.read.parquet(f"{small_dir}/readings.parquet").count()


def test_csv_scan_binds_by_name(spark, small_dir, scratch):
    parquet = scan_readings(spark, f"{small_dir}/readings.parquet").toPandas()
    shuffled = parquet[["value", "device_id", "timestamp", "sensor_type", "reading_id"]].copy()
    shuffled["extra"] = "ignored"
    shuffled["timestamp"] = shuffled["timestamp"].map(
        lambda t: None if t is None or t != t else t.strftime("%Y-%m-%d %H:%M:%S.%f"))
    shuffled.to_csv(f"{scratch}/readings.csv", index=False)
    from_csv = scan_readings(spark, f"{scratch}/readings.csv", fmt="csv").toPandas()
    assert list(from_csv.columns) == ["reading_id", "timestamp", "device_id", "sensor_type",
                                      "value"]
    assert compare_frames(from_csv, parquet) == []


def test_jobs_read_csv_tables(spark, small_dir, scratch):
    for name in ("readings", "anomaly_labels"):
        (spark.read.parquet(f"{small_dir}/{name}.parquet").write.option("header", "true")
         .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch}/{name}.csv"))
    got = validation.contract_report(spark, scratch, row_band=(1, 10**9)).toPandas()
    want = validation.contract_report(spark, small_dir, row_band=(1, 10**9)).toPandas()
    assert compare_frames(got, want) == []
