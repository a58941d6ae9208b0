"""Declared schemas; nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# One landed record as written to a landing file.
RECORD_JSON_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

# The typed history row.
HISTORY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

# One landed line with its provenance, as kept in the landed_records table.
LANDED_SCHEMA = T.StructType([
    T.StructField("landing_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("date", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

# One fetched HTTP response of a monthly history request.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("attempt_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# One run attempt with its arguments.
RUN_SCHEMA = (
    "attempt_id bigint, run_key string, try_number int, logical_date date, requested_at timestamp, start_at date, end_at date, "
    "target_file_system string, target_path string, target_file_name string, s3_bucket string, "
    "s3_creds struct<role_arn string, external_id string, region_name string, server_side_encryption string, sse_kms_key_id string>, "
    "json_read_path string, psql_creds struct<databasename string, username string, password string, host string>"
)
