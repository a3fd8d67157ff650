from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadcast import schemas
from roadcast.functions import payload
from roadcast.operators import readings as rd

# Payloads made up for the test: one valid example per form and one per rejection reason.
CASES = [
    ('{"monitor_id":"000001","speed":"038"}', "000001", 38, None),
    ('{"speed":"007","monitor_id":"000002","lane":"2"}', "000002", 7, None),
    ('{"monitor_id":"000001","speed":41}', "000001", 41, None),
    ('{"monitor_id":"000001","speed":"-5"}', "000001", -5, None),
    ('{ "monitor_id" : "000003" , "speed" : " 40 " }', "000003", 40, None),
    ('{"monitor_id":"12","speed":"0"}', "12", 0, None),
    ('{"monitor_id":"０００００７","speed":"50"}', "０００００７", 50, None),
    (None, None, None, "null_value"),
    ("", None, None, "not_json"),
    ("not json", None, None, "not_json"),
    ('{"monitor_id":"000001","speed":"038"', None, None, "not_json"),
    ("[1, 2]", None, None, "not_json"),
    ('{"monitor_id":"1","speed":"2"},"end of payload",{}', None, None, "not_json"),
    ('{"speed":"010"}', None, None, "no_monitor"),
    ('{"monitor_id":7,"speed":"010"}', None, None, "no_monitor"),
    ('{"monitor_id":"","speed":"010"}', None, None, "no_monitor"),
    ('{"monitor_id":"000001"}', None, None, "no_speed"),
    ('{"monitor_id":"000001","speed":null}', None, None, "no_speed"),
    ('{"monitor_id":"000001","speed":"38.5"}', None, None, "bad_speed"),
    ('{"monitor_id":"000001","speed":38.5}', None, None, "bad_speed"),
    ('{"monitor_id":"000001","speed":"9999999999"}', None, None, "bad_speed"),
    ('{"monitor_id":"000001","speed":"+5"}', None, None, "bad_speed"),
    ('{"monitor_id":"000001","speed":true}', None, None, "bad_speed"),
    ('{"monitor_id":"a:b","speed":-0}', "a:b", 0, None),
    ('{"monitor_id":"a\\u0062","speed":3}', "ab", 3, None),
    ('{"monitor_id":"000001","speed":007}', None, None, "not_json"),
    ('{"monitor_id":"000001","speed":"3}', None, None, "not_json"),
    ('{"monitor_id":"000001","speed":3}}', None, None, "not_json"),
]


def _messages(spark, values):
    rows = [(0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic_partition int, msg_offset long, record_ts timestamp, "
                                       "msg_key string, value string")


def test_decode_reasons(spark):
    out = rd.decode_records(_messages(spark, [c[0] for c in CASES])).orderBy("msg_offset").collect()
    for row, (value, monitor, speed, reason) in zip(out, CASES):
        assert (row["monitor_id"], row["speed"], row["reason"]) == (monitor, speed, reason), value


def test_a_filter_on_the_reason_does_not_read_the_members_again(spark):
    plan = rd.valid_readings(_messages(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$[0].monitor_id") == 2  # once for its type, once for its text


def test_readings_and_rejects_partition_the_records(spark):
    msgs = _messages(spark, [c[0] for c in CASES])
    dup = msgs.unionByName(msgs)
    readings = rd.parse_readings(dup)
    rejects = rd.reject_records(dup)
    assert readings.count() + rejects.count() == len(CASES)
    assert readings.join(rejects, rd.RECORD_KEY).count() == 0


def test_encode_pads_speed(spark):
    df = spark.createDataFrame([("000001", 7), ("000002", -5), ("000003", 140), ("x\"y", 0)],
                               "monitor_id string, speed int")
    values = [r[0] for r in df.select(payload.encode(F.col("monitor_id"), F.col("speed"))).collect()]
    assert values == ['{"monitor_id":"000001","speed":"007"}', '{"monitor_id":"000002","speed":"-005"}',
                      '{"monitor_id":"000003","speed":"140"}', '{"monitor_id":"x\\"y","speed":"000"}']


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.text(min_size=1, max_size=8), st.integers(-2**31, 2**31 - 1)), min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, pairs):
    df = spark.createDataFrame([(0, i, None, m, s) for i, (m, s) in enumerate(pairs)],
                               "topic_partition int, msg_offset long, ts timestamp, monitor_id string, speed int")
    encoded = rd.encode_readings(df).select(F.col("source_partition").alias("topic_partition"),
                                            F.col("source_offset").alias("msg_offset"),
                                            F.col("ts").alias("record_ts"), "msg_key", "value")
    back = rd.decode_records(encoded).orderBy("msg_offset").collect()
    assert [(r["monitor_id"], r["speed"]) for r in back] == pairs


def test_schema_is_explicit(spark):
    assert [f.name for f in schemas.SPEED_MESSAGES.fields] == ["topic_partition", "msg_offset", "record_ts",
                                                                 "msg_key", "value"]


def test_fail_mode_raises_on_invalid_records(spark):
    import pytest

    good = _messages(spark, ['{"monitor_id":"000001","speed":"038"}'])
    assert rd.parse_readings(good, on_error="fail").count() == 1
    bad = _messages(spark, ['{"monitor_id":"000001","speed":"038"}', "not json"])
    with pytest.raises(rd.InvalidRecords):
        rd.parse_readings(bad, on_error="fail")
    assert rd.parse_readings(bad).count() == 1


def test_members_are_cut_at_the_right_marks(spark):
    texts = ['{"monitor_id":"a:é\U0001f697,7","speed":"-05"}', ' { "monitor_id" : " b " , "speed" : -12 }\n', '{"monitor_id":"c","speed":007}']
    rows = payload.decode(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    assert [(r.monitor_id, r.speed, r.reason) for r in rows] == [("a:é\U0001f697,7", -5, None), (" b ", -12, None), (None, None, "not_json")]
