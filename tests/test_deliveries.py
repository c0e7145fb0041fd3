"""Importing CSV deliveries and publishing cleaned dataset versions."""

import datetime as dt
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from wearwatch.sources.tables import MissingColumns, scan_readings

T0 = dt.datetime(2031, 1, 2)
HEADER = "reading_id,timestamp,device_id,sensor_type,value"


def deliver(folder, *files):
    path = Path(folder, "a delivery", "readings.csv")
    path.mkdir(parents=True)
    for n, text in enumerate(files):
        (path / f"{n}.csv").write_text(text, newline="")
    return str(path)


def test_csv_files_keep_every_value(spark, scratch):
    # Device and sensor names are made up to hold everything that CSV must quote.
    path = deliver(
        scratch,
        HEADER + ',extra\n1,2031-01-02 00:00:00.000001,"a ""b"", c\r\nd\\", vibration ,0.1,x\n2,,"",,,\n',
        "value,sensor_type,device_id,timestamp,reading_id\nInfinity,v,Ä,2031-01-02 00:00:00,3\nNaN,v,d,,4\n",
        "")
    rows = sorted(tuple(r) for r in scan_readings(spark, path).collect())
    assert rows == [
        (1, T0 + dt.timedelta(microseconds=1), 'a "b", c\r\nd\\', " vibration ", 0.1),
        (2, None, "", None, None), (3, T0, "Ä", "v", float("inf")), (4, None, "d", "v", None)]


def test_a_file_without_a_required_column_fails(spark, scratch):
    path = deliver(scratch, HEADER + "\n1,,d,v,0.1\n", "reading_id,timestamp,device_id,value\n2,,d,0.1\n")
    with pytest.raises(MissingColumns, match="sensor_type"):
        scan_readings(spark, path)


@pytest.mark.parametrize("row", ["1,,d,v,0.1x", "1.5,,d,v,0.1", "1,yesterday,d,v,0.1", "1,,d,v", "1,,d,v,0.1,2"])
def test_unreadable_rows_fail(spark, scratch, row):
    rows = scan_readings(spark, deliver(scratch, f"{HEADER}\n{row}\n"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        rows.collect()


def delivery(spark, values, positives):
    """Readings a minute apart and a label for each, the first ones anomalous."""
    times = [T0 + dt.timedelta(minutes=i) for i in range(len(values))]
    return (spark.createDataFrame([(i, t, "d", "vibration", v) for i, (t, v) in enumerate(zip(times, values))],
                                  "reading_id long, timestamp timestamp, device_id string, sensor_type string, value double"),
            spark.createDataFrame([(t, "d", int(i < positives)) for i, t in enumerate(times)],
                                  "timestamp timestamp, device_id string, is_anomaly int"))
