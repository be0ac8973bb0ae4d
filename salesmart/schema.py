"""The 50-field sales record shared by the CSV exports and both staging tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 sale fields in export and staging column order.
FIELDS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category",
    "product_price", "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "sale_total_price", "store_name", "store_location",
    "store_city", "store_state", "store_country", "store_phone", "store_email",
    "pet_category", "product_weight", "product_color", "product_size", "product_brand",
    "product_material", "product_description", "product_rating", "product_reviews",
    "product_release_date", "product_expiry_date", "supplier_name", "supplier_contact",
    "supplier_email", "supplier_phone", "supplier_address", "supplier_city",
    "supplier_country",
]

# Integer fields (32-bit in staging).
INT_FIELDS = [
    "id", "customer_age", "product_quantity", "sale_customer_id", "sale_seller_id",
    "sale_product_id", "sale_quantity", "product_reviews",
]

# Decimal fields with their (precision, scale) in staging.
DECIMAL_FIELDS = {
    "product_price": (10, 2),
    "sale_total_price": (10, 2),
    "product_weight": (10, 2),
    "product_rating": (3, 1),
}

# Date fields.
DATE_FIELDS = ["sale_date", "product_release_date", "product_expiry_date"]

# Text fields: everything else, 35 of them.
TEXT_FIELDS = [f for f in FIELDS if f not in INT_FIELDS and f not in DECIMAL_FIELDS and f not in DATE_FIELDS]

# Longest text the strict store accepts per text field, in characters.
# None means unlimited. Fields not listed here are limited to 100 characters.
TEXT_LIMITS = {
    "product_size": 20,
    "customer_postal_code": 50, "seller_postal_code": 50, "store_phone": 50,
    "supplier_phone": 50, "customer_pet_type": 50, "pet_category": 50, "product_color": 50,
    "customer_email": 200, "seller_email": 200, "store_email": 200, "supplier_email": 200,
    "product_name": 200, "store_name": 200, "supplier_name": 200, "store_location": 200,
    "supplier_contact": 200, "supplier_address": 200,
    "product_description": None,
}
DEFAULT_TEXT_LIMIT = 100


def text_limit(field: str) -> int | None:
    """Character limit of a text field in the strictly typed store."""
    return TEXT_LIMITS.get(field, DEFAULT_TEXT_LIMIT)


def field_type(field: str) -> T.DataType:
    """Spark type of a staging column."""
    if field in INT_FIELDS:
        return T.IntegerType()
    if field in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[field]
        return T.DecimalType(p, s)
    if field in DATE_FIELDS:
        return T.DateType()
    return T.StringType()


STAGING_SCHEMA = T.StructType([T.StructField(f, field_type(f), True) for f in FIELDS])
