"""Request decoding, validation, history features and replies."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.support import compare_frames
from wearwatch.functions.scores import risk_score, verdict, standin_score
from wearwatch.operators import requests as rq
from wearwatch.sources.tables import Tables

REQ_SCHEMA = "request_id long, received_at timestamp, payload string"
R_SCHEMA = "reading_id long, timestamp timestamp, device_id string, sensor_type string, value double"
T0 = dt.datetime(2031, 1, 2)


def requests(spark, payloads):
    return spark.createDataFrame(
        [(i, T0, p) for i, p in enumerate(payloads, start=1)], REQ_SCHEMA)


def test_validation_order_and_messages(spark):
    # Payloads made up for the test, covering each check in order.
    payloads = [
        json.dumps({"device_id": "R0000001-B4"}),
        json.dumps({"device_id": "R0000001-B4", "timestamp": "2031-01-20 08:00:00", "value": "0.2"}),
        json.dumps({"device_id": "R0000001-B4", "timestamp": "2031-01-20 08:00:00", "value": "abc"}),
        json.dumps({"device_id": "R0000001-B4", "timestamp": "2031-01-20 08:00:00", "value": None}),
        json.dumps({"device_id": "R0000001-B4", "timestamp": "2031-01-20 08:00:00", "value": -1}),
        '{"device_id": "R0000001-B4", "timestamp":',
        json.dumps({"device_id": "R0000001-B4", "timestamp": "20/01/2031 08:00", "value": 0.1}),
        json.dumps({"device_id": None, "timestamp": "2031-01-20T08:00:00.5", "value": 0.1}),
        json.dumps({"device_id": "R0000001-B4", "timestamp": "2031-01-20 08:00:00", "value": True}),
        json.dumps({"timestamp": "2031-01-20 08:00:00", "value": 0.1, "note": "x" * 500}),
        json.dumps({"device_id": 17, "timestamp": "2031-01-20T08:00:00.123456", "value": 0,
                    "extra": [1, 2]}),
    ]
    got = {r.request_id: r for r in rq.validate_requests(requests(spark, payloads)).collect()}
    assert got[1].error == "missing required field: timestamp"
    assert got[2].error is None and got[2].value == 0.2
    assert got[3].error == "bad field value: value"
    assert got[4].error == "bad field value: value"
    assert got[5].error == "value must be non-negative"
    assert got[6].error == "malformed request"
    assert got[7].error == "bad field value: timestamp"
    assert got[8].error == "bad field value: device_id"
    assert got[9].error == "bad field value: value"
    assert got[10].error == "missing required field: device_id"
    assert got[11].error is None and got[11].device_id == "17"
    assert got[11].ts == dt.datetime(2031, 1, 20, 8, 0, 0, 123456)
    assert got[11].timestamp_text == "2031-01-20T08:00:00.123456"


def test_rounding_and_verdict(spark):
    df = spark.createDataFrame([(0.5,), (0.49996,), (0.12345,)], "risk double")
    rows = df.select(risk_score(F.col("risk")).alias("s"), verdict(F.col("risk")).alias("v")).collect()
    assert (rows[0].s, rows[0].v) == (0.5, "anomaly")
    assert (rows[1].s, rows[1].v) == (0.5, "normal")
    assert rows[2].s == 0.1234


def _history(spark):
    rows = [(1, 0, 1.0), (2, 0, 2.0), (3, 1800, 3.0), (4, 3600, 5.0), (5, 3600, 7.0),
            (6, 10800, 9.0)]
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=s), "same", "vibration", v) for i, s, v in rows], R_SCHEMA)


def test_requests_never_see_each_other(spark):
    at = T0 + dt.timedelta(seconds=3600)
    valid = spark.createDataFrame(
        [(1, "same", at, 9.0), (2, "same", at, 3.0), (3, "unknown", at, 4.0)],
        "request_id long, device_id string, ts timestamp, value double")
    got = {r.request_id: r for r in rq.request_features(valid, _history(spark)).collect()}
    assert got[1].rolling_mean_1h == pytest.approx(6.0)
    assert got[1].rolling_std_1h == pytest.approx(2.5820, abs=1e-4)
    assert got[1].deviation_from_baseline == pytest.approx(4.5)
    assert got[2].rolling_mean_1h == pytest.approx(4.5)
    assert got[2].rolling_std_1h == pytest.approx(1.9149, abs=1e-4)
    assert got[2].deviation_from_baseline == pytest.approx(-0.5)
    assert (got[3].rms_value, got[3].rolling_mean_1h, got[3].rolling_std_1h,
            got[3].deviation_from_baseline) == (4.0, 4.0, 0.0, 0.0)
    alone = rq.request_features(valid.where(F.col("request_id") == 2), _history(spark)).first()
    assert alone.rolling_mean_1h == pytest.approx(got[2].rolling_mean_1h)


def test_stored_history_gives_the_same_features(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    prepared = rq.PreparedHistory.of(t.readings())
    prepared.write(f"{scratch}/history")
    stored = rq.PreparedHistory.read(spark, f"{scratch}/history")
    valid = rq.valid_requests(t.requests())
    a = rq.request_features(valid, stored).toPandas()
    b = rq.request_features(valid, t.readings()).toPandas()
    assert compare_frames(a, b) == []


@pytest.mark.parametrize("payload", [
    '{"device_id": "D", "timestamp": "2031-01-20 08:00:00", "value": 1} tail',
    '{"device_id": "D"} {"device_id": "E"}',
    '{"device_id": "D"}, {"device_id": "E"}',
    "{'device_id': 'D', 'timestamp': '2031-01-20 08:00:00', 'value': 1}",
    '{"device_id": "D", "timestamp": "2031-01-20 08:00:00", "value": 1}],[{"a": 1}',
    '{"device_id": "D", "timestamp": "2031-01-20 08:00:00", "value": 1}, "y": {"a": 1}',
    '[{"device_id": "D", "timestamp": "2031-01-20 08:00:00", "value": 1}]',
])
def test_text_that_is_not_one_json_object_is_malformed(spark, payload):
    # The payloads are made up for this test.
    df = spark.createDataFrame([(1, payload)], "request_id long, payload string")
    assert rq.validate_requests(df).first().error == "malformed request"


def test_standin_score_of_missing_infinite_and_nearly_tied_features(spark):
    rows = [(1, None), (2, float("nan")), (3, float("inf")), (4, 0.1500005 - 5e-10), (5, 0.1500005)]
    df = spark.createDataFrame(rows, "i int, x double").select("i", standin_score(F.col("x")).alias("s"))
    got = {r.i: r.s for r in df.collect()}
    assert got[1] == got[2] == 0.0 and got[3] == 1.0
    assert got[4] == pytest.approx(0.5, abs=1e-12)
    assert got[5] == pytest.approx(0.150001 / 0.300001, abs=1e-12)
