"""Declared schemas of the timing-feed tables.

Jobs read with these schemas instead of inferring them, so a changed feed
fails loudly at the reader rather than deep inside a join.
"""

from pyspark.sql import types as T

EVENT_CALENDAR = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("series_name", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("circuit", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("event_format", T.StringType()),
    T.StructField("session_names", T.ArrayType(T.StringType())),
    T.StructField("event_date", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
])

LAP_TIMING = T.StructType([
    T.StructField("lap_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("car_number", T.IntegerType()),
    T.StructField("team", T.StringType()),
    T.StructField("lap_number", T.IntegerType()),
    T.StructField("lap_time_us", T.LongType()),
    T.StructField("sector1_us", T.LongType()),
    T.StructField("sector2_us", T.LongType()),
    T.StructField("sector3_us", T.LongType()),
    T.StructField("compound", T.StringType()),
    T.StructField("tyre_life", T.IntegerType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("deleted_reason", T.StringType()),
    T.StructField("lap_start_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SESSION_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("driver", T.StringType()),
    T.StructField("car_number", T.IntegerType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("position", T.DoubleType()),
    T.StructField("q1_us", T.LongType()),
    T.StructField("q2_us", T.LongType()),
    T.StructField("q3_us", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("min_child_weight", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("reg_alpha", T.DoubleType()),
    T.StructField("reg_lambda", T.DoubleType()),
    T.StructField("random_state", T.IntegerType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("series_id", T.LongType()),
    T.StructField("target_season", T.IntegerType()),
    T.StructField("target_round", T.IntegerType()),
    T.StructField("history_seasons", T.ArrayType(T.IntegerType())),
    T.StructField("use_fp1", T.BooleanType()),
    T.StructField("use_fp2", T.BooleanType()),
    T.StructField("use_fp3", T.BooleanType()),
    T.StructField("model_type", T.StringType()),
    T.StructField("model_params", MODEL_PARAMS),
    T.StructField("metrics", T.ArrayType(T.StringType())),
    T.StructField("output_prefix", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

TABLES = {
    "event_calendar": EVENT_CALENDAR,
    "lap_timing": LAP_TIMING,
    "session_results": SESSION_RESULTS,
    "forecast_requests": FORECAST_REQUESTS,
}

SESSION_KEYS = ["series_id", "season", "round", "session_type"]
WEEKEND_KEYS = ["series_id", "season", "round"]
PRACTICE_SESSIONS = ["FP1", "FP2", "FP3"]
