"""The payment schema and the metadata columns shared across layers.

Columns prefixed with an underscore are metadata. All other columns are business data and are
used in change detection, profiling and tie-breaking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Payment schema as sent by producers, in table column order.
PAYMENT_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("user_id", LongType()),
        StructField("user_name", StringType()),
        StructField("email", StringType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("merchant", StringType()),
        StructField("merchant_city", StringType()),
        StructField("merchant_country", StringType()),
        StructField("category", StringType()),
        StructField("payment_method", StringType()),
        StructField("card_last4", StringType()),
        StructField("status", StringType()),
        StructField("timestamp", StringType()),
        StructField("ip_address", StringType()),
        StructField("device", StringType()),
    ]
)
PAYMENT_FIELDS = tuple(PAYMENT_SCHEMA.fieldNames())
PAYMENT_KEY = ("transaction_id",)

# Low-cardinality categorical fields.
CODED_FIELDS = (
    "currency",
    "category",
    "payment_method",
    "status",
    "device",
    "merchant_country",
)

# Valid payment categories and the maximum plausible amount.
PAYMENT_CATEGORIES = (
    "retail",
    "food",
    "travel",
    "entertainment",
    "healthcare",
    "utilities",
)
MAX_AMOUNT = 99999

ORDER_LINE_KEY = ("order_id", "line_no")

INGESTED_AT = "_bronze_ingested_at"
INGEST_DAY = "_bronze_ingest_day"
SOURCE_FILE = "_bronze_source_file"
SOURCE_SYSTEM = "_bronze_source_system"
BATCH_ID = "_bronze_batch_id"
ROUTE = "_bronze_route"
RESCUED_DATA = "_rescued_data"
CORRUPT_RECORD = "_corrupt_record"

PROCESSED_AT = "_silver_processed_at"
ROW_HASH = "_silver_hash"
PERIOD = "_period"

# Sort order for versions of a payment: ingestion time, with the source file as a tie-breaker.
ARRIVAL_ORDER = (INGESTED_AT, SOURCE_FILE)


def business_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-metadata columns, in schema order."""
    return [name for name in df.columns if not name.startswith("_")]
