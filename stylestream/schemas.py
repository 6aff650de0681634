"""Declared schemas of the stored tables.

Inputs are read with these schemas instead of inference: inference costs a
full pass over the data and can change types from one file to the next.
"""

from pyspark.sql import types as T

# Eight columns of a clickstream landing file, in file order.
CLICKSTREAM_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("duration_seconds", T.IntegerType()),
    ]
)
EVENT_COLUMNS = [f.name for f in CLICKSTREAM_EVENT_SCHEMA.fields]

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)
PRODUCT_COLUMNS = [f.name for f in PRODUCT_SCHEMA.fields]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("loyalty_tier", T.StringType()),
        T.StructField("total_purchases", T.IntegerType()),
        T.StructField("ltv", T.DoubleType()),
        T.StructField("last_purchase_date", T.DateType()),
    ]
)
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

# Columns of the enriched (silver) clickstream, in table order.
SILVER_COLUMNS = [
    "event_id",
    "customer_id",
    "event_type",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "event_timestamp",
    "duration_seconds",
    "session_id",
]

GOLD_COLUMNS = [
    "customer_id",
    "category",
    "interest_score",
    "event_count",
    "last_interaction",
    "rank",
]

# Columns of one recent-activity element, as served to the assistant.
ACTIVITY_FIELDS = [
    "event_type",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "event_timestamp",
]

CATEGORY_FIELDS = ["category", "interest_score", "event_count", "last_interaction"]

# Profile fields kept for serving; email and the key are dropped.
PROFILE_SERVING_FIELDS = [
    "first_name",
    "last_name",
    "signup_date",
    "loyalty_tier",
    "total_purchases",
    "ltv",
    "last_purchase_date",
]

INDEX_COLUMNS = PRODUCT_COLUMNS + [
    "description",
    "embedding",
    "description_sha256",
    "norm",
]

SEARCH_HIT_COLUMNS = [
    "request_id",
    "rank",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "score",
]

CHAT_MESSAGE_TYPE = T.StructType(
    [T.StructField("role", T.StringType()), T.StructField("content", T.StringType())]
)
CHAT_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("messages", T.ArrayType(CHAT_MESSAGE_TYPE)),
    ]
)

CATALOG_CHANGE_SCHEMA = T.StructType(
    PRODUCT_SCHEMA.fields
    + [
        T.StructField("change_type", T.StringType()),
        T.StructField("commit_version", T.LongType()),
        T.StructField("commit_timestamp", T.TimestampType()),
    ]
)

RECOMMENDATION_COLUMNS = [
    "request_id",
    "customer_id",
    "query_text",
    "product_ids",
    "reply",
    "error",
]
