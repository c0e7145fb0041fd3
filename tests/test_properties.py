"""Property checks against brute-force evaluations of the definitions."""

import datetime as dt
import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wearwatch.operators.features import causal_features
from wearwatch.operators.requests import request_features

T0 = dt.datetime(2031, 1, 2)
HOUR = 3600
SCHEMA = "reading_id long, timestamp timestamp, device_id string, sensor_type string, value double"

reading = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 3 * HOUR),
                    st.one_of(st.none(), st.floats(0, 10, allow_nan=False)))


def brute_causal(rows):
    out = {}
    for rid, (dev, t, v) in enumerate(rows):
        mine = [(t2, r2, v2) for r2, (d2, t2, v2) in enumerate(rows) if d2 == dev]
        upto = [x for x in mine if (x[0], x[1]) <= (t, rid)]
        frame = [x[2] for x in upto if x[0] > t - HOUR and x[2] is not None]
        base = [x[2] for x in upto if x[2] is not None]
        mean = sum(frame) / len(frame) if frame else None
        std = statistics.stdev(frame) if len(frame) >= 2 else 0.0
        dev_b = v - sum(base) / len(base) if v is not None and base else None
        out[rid] = (mean, std, dev_b)
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=1, max_size=30))
def test_causal_features_equal_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=t), d, "vibration", v) for i, (d, t, v) in enumerate(rows)],
        SCHEMA)
    want = brute_causal(rows)
    got = {r.reading_id: (r.rolling_mean_1h, r.rolling_std_1h, r.deviation_from_baseline)
           for r in causal_features(df).collect()}
    assert got.keys() == want.keys()
    for k, (m, s, b) in want.items():
        assert close(got[k][0], m) and close(got[k][1], s) and close(got[k][2], b), k


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(reading, min_size=0, max_size=25),
       st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3 * HOUR),
                          st.floats(0, 10, allow_nan=False)), min_size=1, max_size=5))
def test_request_features_equal_appending_each_request_alone(spark, history, reqs):
    hist = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=t), d, "vibration", v) for i, (d, t, v) in enumerate(history)],
        SCHEMA)
    valid = spark.createDataFrame(
        [(j, d, T0 + dt.timedelta(seconds=t), v) for j, (d, t, v) in enumerate(reqs)],
        "request_id long, device_id string, ts timestamp, value double")
    got = {r.request_id: r for r in request_features(valid, hist).collect()}
    for j, (d, t, v) in enumerate(reqs):
        mine = [(t2, v2) for (d2, t2, v2) in history if d2 == d and v2 is not None and t2 <= t]
        frame = [v2 for t2, v2 in mine if t2 > t - HOUR] + [v]
        base = [v2 for _, v2 in mine] + [v]
        std = statistics.stdev(frame) if len(frame) >= 2 else 0.0
        r = got[j]
        assert close(r.rolling_mean_1h, sum(frame) / len(frame))
        assert close(r.rolling_std_1h, std)
        assert close(r.deviation_from_baseline, v - sum(base) / len(base))
