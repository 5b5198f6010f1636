"""Column layouts of connection records, topic messages and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 measurements of a connection record, in file order.
MEASUREMENTS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

# Measurements that are free text rather than numbers.
TEXT_MEASUREMENTS = ["protocol_type", "service", "flag"]

# Measurements that hold a rate between 0 and 1, written with two decimals.
RATE_MEASUREMENTS = [
    "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate", "same_srv_rate",
    "diff_srv_rate", "srv_diff_host_rate", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate",
]

# Whole-number measurements: every measurement that is neither text nor a rate.
COUNT_MEASUREMENTS = [
    c for c in MEASUREMENTS if c not in TEXT_MEASUREMENTS and c not in RATE_MEASUREMENTS
]

# A training line carries the measurements, the attack name and a difficulty score.
TRAINING_COLUMNS = MEASUREMENTS + ["label_name", "difficulty"]

# The model's input features, in vector order.
FEATURES = ["duration", "src_bytes", "dst_bytes"]

# The class that a label name must equal exactly to count as benign traffic.
BENIGN_LABEL = "normal"

# Topic that carries connection records.
TRAFFIC_TOPIC = "network_traffic"


# The five fields the scorer takes from each traffic message.
DECODED_SCHEMA = T.StructType([
    T.StructField("duration", T.IntegerType(), True),
    T.StructField("protocol_type", T.StringType(), True),
    T.StructField("src_bytes", T.IntegerType(), True),
    T.StructField("dst_bytes", T.IntegerType(), True),
    T.StructField("label", T.IntegerType(), True),
])

# All fields of a traffic message as they are read first: integers where the wire
# must carry a JSON integer, text everywhere else.
RECORD_WIRE_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in FEATURES or c == "label" else T.StringType(), True)
    for c in [*MEASUREMENTS, "label"]
])

# Traffic messages with all their measurements, typed.
RECORD_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    *(T.StructField(c, T.StringType() if c in TEXT_MEASUREMENTS
                    else T.DoubleType() if c in RATE_MEASUREMENTS else T.IntegerType(), True)
      for c in MEASUREMENTS),
    T.StructField("label", T.IntegerType(), True),
])

# Traffic messages that can't be used, as they came.
REJECT_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Rows of the prediction and quarantine tables.
PREDICTION_SCHEMA = T.StructType(
    list(DECODED_SCHEMA.fields)
    + [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("features", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("rawPrediction", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("probability", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("prediction", T.DoubleType(), True),
    ]
)

PREDICTION_COLUMNS = [f.name for f in PREDICTION_SCHEMA.fields]

# Records as a broker source delivers them (the Kafka source layout, with
# ``timestampType`` spelled ``timestamp_type``).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

# Lines of capture or training files, one row per line.
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

# One row per listed object of an object store.
LISTING_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType(), True),
    T.StructField("size", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("etag", T.StringType(), True),
    T.StructField("is_dir", T.BooleanType(), True),
])
