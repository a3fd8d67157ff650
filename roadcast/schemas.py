"""Explicit schemas of every table the jobs read or write."""

from pyspark.sql import types as T

SPEED_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MONITOR_LINKS = T.StructType([
    T.StructField("target_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("monitor_id", T.StringType()),
])

STORE_SNAPSHOT = T.StructType([
    T.StructField("hash_key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

MODEL_STORE = T.StructType([
    T.StructField("model_uri", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("intercepts", T.ArrayType(T.DoubleType())),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("at_text", T.StringType()),
    T.StructField("target_id", T.StringType()),
])

# Typed readings: one per distinct topic record with a valid payload.
READINGS = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("monitor_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("speed", T.IntegerType()),
])

# Per-monitor bucket statistics, partitioned by day on disk.
STATS = T.StructType([
    T.StructField("monitor_id", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("speed_sum", T.LongType()),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("avg_speed", T.DoubleType()),
    T.StructField("day", T.DateType()),
])

FORECASTS = T.StructType([
    T.StructField("target_id", T.StringType()),
    T.StructField("bucket_ts", T.TimestampType()),
    T.StructField("speed_class", T.IntegerType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("model_uri", T.StringType()),
])

KV = T.StructType([
    T.StructField("hash_key", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLES = {
    "speed_messages": SPEED_MESSAGES,
    "monitor_links": MONITOR_LINKS,
    "store_snapshot": STORE_SNAPSHOT,
    "model_store": MODEL_STORE,
    "forecast_requests": FORECAST_REQUESTS,
}
