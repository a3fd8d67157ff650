"""Payloads, store keys and times that must be read strictly, and topics of several part files."""

import os
import subprocess
import sys

import pytest

from roadcast.functions import payload
from roadcast.operators import store

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.mark.parametrize("value, reason", [
    ('{"monitor_id":"000001","speed":38}', None),
    ('{"monitor_id":"000001","speed":38.0}', payload.BAD_SPEED),
    ('{"monitor_id":"000001","speed":"38\\n"}', payload.BAD_SPEED),
    ('{"monitor_id":"000001","speed":"38"} junk }', payload.NOT_JSON),
    ('{"monitor_id":"000001","speed":"38"} {"a":1}', payload.NOT_JSON),
    ('{"monitor_id":"000001","speed":"38"},{"a":1}', payload.NOT_JSON),
])
def test_payload_must_be_one_object_with_a_whole_speed(spark, value, reason):
    row = payload.decode(spark.createDataFrame([(value,)], "value string")).first()
    assert row.reason == reason


def test_a_line_break_after_the_digits_is_not_a_statistic(spark):
    entries = spark.createDataFrame([("20260308_000001", "1200", "12_3\n")], "hash_key string, field string, value string")
    assert store.import_stats(entries).count() == 0


def test_anchors_do_not_depend_on_the_machines_time_zone(data_root):
    code = ("from roadcast.session import build_session; from roadcast.plans import training; import sys;"
            "s = build_session('local[2]');"
            "r = training.training_anchors(s, sys.argv[1]).selectExpr('date_format(min(bucket_ts), \"HH:mm\")',"
            "'date_format(max(bucket_ts), \"HH:mm\")').first(); print('FOUND', *r)")
    run = subprocess.run([sys.executable, "-c", code, os.path.join(data_root, "sf0.001")], capture_output=True, text=True,
                         cwd=ROOT, env=os.environ | {"TZ": "America/New_York", "PYTHONPATH": ROOT})
    assert "FOUND 17:03 18:00" in run.stdout, run.stderr[-2000:]


def test_late_records_read_no_message_text(spark, data_root):
    from roadcast.plans import monitoring

    plan = monitoring.late_record_report(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().toString()
    assert "value" not in plan.split("ReadSchema")[1].splitlines()[0]
