"""Schemas of the sources and of the bronze, silver and gold tables."""

from pyspark.sql import types as T

# The open-end date of a current client-history version.
OPEN_END = "5999-12-31"

# Landed client extract rows: one row per CSV line, reg_date kept as text.
CLIENT_EXTRACT = T.StructType([
    T.StructField("extract_date", T.DateType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("reg_date", T.StringType()),
])

ACCOUNT_EXTRACT = T.StructType([
    T.StructField("extract_date", T.DateType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("acc_type", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

# A message of the transaction topic, shaped like a Kafka record.
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The fixed seven-field schema of a transaction event; ts stays text in bronze.
TX_EVENT = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tx_type", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ts", T.StringType()),
])
# A landed transaction: the event as parsed, and where and when its message arrived.
BRONZE_TX = T.StructType([*TX_EVENT, *[f for f in TOPIC_MESSAGE if f.name in ("partition", "offset", "timestamp")]])
TX_EVENT_DDL = ("tx_id BIGINT, account_id BIGINT, amount DOUBLE, tx_type STRING, "
                "merchant STRING, status STRING, ts STRING")

SILVER_CLIENT_COLUMNS = ["client_id", "full_name", "city", "segment", "reg_date"]
SILVER_ACCOUNT_COLUMNS = ["account_id", "client_id", "acc_type", "balance", "open_date", "status"]
SILVER_TX_COLUMNS = ["tx_id", "account_id", "amount", "tx_type", "merchant", "status", "ts"]
SCD2_COLUMNS = ["client_id", "full_name", "city", "segment", "valid_from", "hash_diff",
                "valid_to", "is_current"]
