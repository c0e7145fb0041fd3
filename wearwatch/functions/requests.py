"""Column expressions that decode and check JSON scoring requests.

A request is a JSON object with device_id, timestamp (text) and value. Checks run in a
fixed order and the first failure is the request's error:

1. the payload is not a JSON object                -> 'malformed request'
2. device_id, timestamp or value is absent          -> 'missing required field: NAME'
3. value is not a finite decimal number (a JSON number or a string holding one; NULL,
   booleans, other text, NaN and infinities fail)  -> 'bad field value: value'
4. timestamp is not text of the form yyyy-MM-dd HH:mm:ss (or with T), optionally with
   1-6 fraction digits, naming a real time          -> 'bad field value: timestamp'
5. device_id is NULL                                -> 'bad field value: device_id'
6. value is below 0                                 -> 'value must be non-negative'

Parsing uses Spark's JSON reader into a string map, so every field keeps its raw JSON text
(strings unquoted, numbers and booleans as written) and a key holding null still counts as
present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_FIELDS = ("device_id", "timestamp", "value")
# A finite decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# yyyy-MM-dd HH:mm:ss or yyyy-MM-ddTHH:mm:ss, with 1-6 optional fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

MALFORMED = "malformed request"
BAD_VALUE = "bad field value: value"
BAD_TIMESTAMP = "bad field value: timestamp"
BAD_DEVICE = "bad field value: device_id"
NEGATIVE = "value must be non-negative"


def payload_map(payload: Column) -> Column:
    """The payload as map<string,string>; NULL when it is not a JSON object."""
    # The reader stops after the first object and accepts single quotes by default, so the text as
    # a whole must also be exactly one element of an array and exactly one member of an object: text
    # that closes one kind of bracket early cannot fit the other.
    element = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    member = F.json_object_keys(F.concat(F.lit('{"x":'), payload, F.lit("}")))
    return F.when(element & (F.size(member) == 1),
                  F.from_json(payload, "map<string,string>", {"allowSingleQuotes": "false"}))


def has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def raw_field(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def parsed_value(raw: Column) -> Column:
    """The value as a double when its text is a finite decimal number, else NULL."""
    ok = raw.rlike(DECIMAL_PATTERN)
    number = F.when(ok, F.trim(raw)).cast("double")
    return F.when(ok & ~F.isnan(number) & (F.abs(number) < F.lit(float("inf"))), number)


def parsed_timestamp(raw: Column, session_time_zone: str = "UTC") -> Column:
    """The timestamp text read as UTC wall-clock time, else NULL.

    Spark parses zone-less text in the session time zone; the result is shifted so that
    the text always means UTC, whatever ``session_time_zone`` is.
    """
    ok = raw.rlike(TIMESTAMP_PATTERN)
    text = F.regexp_replace(raw, "T", " ")
    local = F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    if session_time_zone not in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        local = F.from_utc_timestamp(local, session_time_zone)
    return F.when(ok, local)


def request_error(m: Column, value: Column, ts: Column, device_raw: Column) -> Column:
    """The first failing check's message, or NULL for a valid request."""
    chain = F.when(m.isNull(), F.lit(MALFORMED))
    for key in REQUIRED_FIELDS:
        chain = chain.when(~has_key(m, key), F.lit(f"missing required field: {key}"))
    return (chain.when(value.isNull(), F.lit(BAD_VALUE))
            .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
            .when(device_raw.isNull(), F.lit(BAD_DEVICE))
            .when(value < 0, F.lit(NEGATIVE)))
