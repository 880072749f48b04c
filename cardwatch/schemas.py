"""Fixed schemas of the tables the job reads and writes.  Nothing is inferred."""

from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

# Typed transaction feed as landed from producers.
CARD_EVENTS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("device_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
    ]
)

# Raw message stream: one message body per row, in queue order.
TX_PAYLOADS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Validated event, as produced from a raw message.
VALID_EVENT = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location", LOCATION),
        T.StructField("device_id", T.StringType()),
    ]
)

# The scored transaction table, in column order.
TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("location_latitude", T.DoubleType()),
        T.StructField("location_longitude", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("tx_count_10m", T.LongType()),
        T.StructField("tx_sum_10m", T.DoubleType()),
        T.StructField("impossible_travel", T.LongType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)
TRANSACTIONS_REQUIRED = (
    "transaction_id",
    "timestamp",
    "card_id",
    "amount",
    "merchant_id",
    "merchant_category",
    "location_latitude",
    "location_longitude",
    "processed_timestamp",
)

# The alert table, in column order.  Every column is required.
ALERTS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("processed_timestamp", T.TimestampType()),
    ]
)
ALERTS_REQUIRED = tuple(f.name for f in ALERTS.fields)

# Rejected messages, bytes unchanged, with the failing stage and the violation codes.
DEAD_LETTERS = T.StructType(
    [
        T.StructField("arrival_seq", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("stage", T.StringType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

TRAINING_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("tx_count_10m", T.LongType()),
        T.StructField("tx_sum_10m", T.DoubleType()),
        T.StructField("impossible_travel", T.LongType()),
        T.StructField("is_fraud", T.LongType()),
    ]
)

MODEL_RESPONSES = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("instance", T.ArrayType(T.DoubleType())),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
    ]
)

ALERT_HISTORY = ALERTS
TXN_HISTORY = TRANSACTIONS

TABLES = {
    "card_events": CARD_EVENTS,
    "shared_card_events": CARD_EVENTS,
    "tx_payloads": TX_PAYLOADS,
    "txn_history": TXN_HISTORY,
    "alert_history": ALERT_HISTORY,
    "metric_samples": METRIC_SAMPLES,
    "training_rows": TRAINING_ROWS,
    "model_responses": MODEL_RESPONSES,
}
