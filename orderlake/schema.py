"""Order event schema: fields, curated data types and allowed values."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CURATED_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("event_time", TimestampType()),
        StructField("customer_id", StringType()),
        StructField("category", StringType()),
        StructField("quantity", IntegerType()),
        StructField("unit_price", DoubleType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("country", StringType()),
        StructField("payment_method", StringType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)

DATE_PARTS = ("year", "month", "day")
MONTH_PARTS = ("year", "month")
CURATED_COLUMNS = tuple(CURATED_SCHEMA.names)
ORDER_FIELDS = tuple(name for name in CURATED_COLUMNS if name not in DATE_PARTS)
NUMERIC_TYPES = {"quantity": "int", "unit_price": "double", "amount": "double"}
TEXT_FIELDS = tuple(name for name in ORDER_FIELDS if name not in NUMERIC_TYPES)

# Allowed values for the categorical columns.
CATEGORIES = ("electronics", "books", "grocery", "clothing", "home")
COUNTRIES = ("US", "GB", "DE", "FR", "BR")
PAYMENT_METHODS = ("card", "paypal", "gift_card", "bank_transfer")
CURRENCY = "USD"
