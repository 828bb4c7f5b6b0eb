"""Declared schemas.  Nothing in the library infers a schema."""

from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType, TimestampType)

PRICE_TYPE = DecimalType(12, 2)

# The nine fields of an event line, in file order.
EVENT_FIELDS = ["event_time", "event_type", "product_id", "category_id", "category_code",
                "brand", "price", "user_id", "user_session"]

EVENT_SCHEMA = StructType([
    StructField("event_time", TimestampType()),
    StructField("event_type", StringType()),
    StructField("product_id", StringType()),
    StructField("category_id", StringType()),
    StructField("category_code", StringType()),
    StructField("brand", StringType()),
    StructField("price", PRICE_TYPE),
    StructField("user_id", StringType()),
    StructField("user_session", StringType()),
])

SHOP_EVENT_SCHEMA = StructType([StructField("seq", LongType(), False)] + EVENT_SCHEMA.fields)

EVENT_LINE_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

# A message on a topic, as the file transport stores it.
MESSAGE_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("topic", StringType(), False),
    StructField("msg_key", StringType()),
    StructField("value", StringType()),
    StructField("published_at", TimestampType()),
])

# The value of a keyed count message.
COUNT_VALUE_DDL = "productId string, count bigint"

WINDOW_PARTIAL_SCHEMA = StructType([
    StructField("shard_id", LongType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("product_id", StringType()),
    StructField("views", LongType()),
    StructField("purchases", LongType()),
    StructField("category_code", StringType()),
    StructField("first_event_time", TimestampType()),
    StructField("first_seq", LongType()),
])

PRODUCT_CATALOGUE_SCHEMA = StructType([
    StructField("entry_id", LongType(), False),
    StructField("product_id", StringType(), False),
    StructField("valid_from", DateType(), False),
    StructField("category_code", StringType()),
    StructField("brand", StringType()),
])

LEADERBOARD_REPORT_SCHEMA = StructType([
    StructField("report_id", LongType(), False),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("report", StringType()),
])
