"""Declared schemas of the raw collections and of the star tables.

Raw documents are read under these schemas rather than inferred ones, so a
scan never has to sample the data and an empty collection still has every
column.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [T.StructField(f, T.StringType()) for f in ("city", "state", "country")]
)

CART_LINE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
    ]
)


def _fields(spec: str) -> list[T.StructField]:
    kinds = {
        "long": T.LongType(),
        "string": T.StringType(),
        "double": T.DoubleType(),
        "int": T.IntegerType(),
        "date": T.DateType(),
        "timestamp": T.TimestampType(),
        "money": T.DecimalType(10, 2),
        "address": ADDRESS,
        "lines": T.ArrayType(CART_LINE),
    }
    out = []
    for item in spec.split(","):
        name, kind = item.split()
        out.append(T.StructField(name, kinds[kind]))
    return out


USER_DOCUMENT = T.StructType(
    _fields(
        "id long, firstName string, lastName string, maidenName string, age long,"
        "gender string, email string, phone string, username string, password string,"
        "birthDate string, height double, weight double, cpf string, cnpj string,"
        "address address, image string, bloodGroup string, eyeColor string, ip string,"
        "macAddress string, university string, userAgent string, role string"
    )
)

PRODUCT_DOCUMENT = T.StructType(
    _fields(
        "id long, title string, description string, category string, brand string,"
        "sku string, price double, discountPercentage double, rating double, stock long,"
        "weight double, minimumOrderQuantity long, warrantyInformation string,"
        "shippingInformation string, availabilityStatus string, returnPolicy string,"
        "thumbnail string"
    )
)

CART_DOCUMENT = T.StructType(
    _fields(
        "id long, userId long, products lines, total double, discountedTotal double,"
        "totalProducts long, totalQuantity long, transaction_date string"
    )
)

_SEQ = T.StructField("_seq", T.LongType())
_INGESTED_AT = T.StructField("_ingested_at", T.TimestampType())

RAW_USERS = T.StructType(USER_DOCUMENT.fields + [_SEQ])
RAW_PRODUCTS = T.StructType(PRODUCT_DOCUMENT.fields + [_SEQ])
RAW_CARTS = T.StructType(CART_DOCUMENT.fields + [_INGESTED_AT, _SEQ])

RAW_SCHEMAS = {
    "raw_users": RAW_USERS,
    "raw_products": RAW_PRODUCTS,
    "raw_carts": RAW_CARTS,
}

# Document schemas by the stem of an exported JSON file.
DOCUMENT_SCHEMAS = {
    "users": USER_DOCUMENT,
    "products": PRODUCT_DOCUMENT,
    "carts": CART_DOCUMENT,
}

DIM_USERS = T.StructType(
    _fields(
        "user_id int, first_name string, last_name string, age int, gender string,"
        "city string, state string, country string"
    )
)
DIM_PRODUCTS = T.StructType(
    _fields("product_id int, title string, price money, rating double, brand string")
)
DIM_TIME = T.StructType(_fields("time_id int, date date, year int, month int, day int"))
FACT_SALES = T.StructType(
    _fields(
        "sale_id long, user_id int, product_id int, time_id int, unit_price money,"
        "quantity int, cart_seq long"
    )
)

STAR_SCHEMAS = {
    "dim_users": DIM_USERS,
    "dim_products": DIM_PRODUCTS,
    "dim_time": DIM_TIME,
    "fact_sales": FACT_SALES,
}

# Quarantined cart lines with all that a later sale needs, and the load that
# quarantined them (its staging folder name).
REJECTED_LINES = T.StructType(
    _fields(
        "cart_seq long, line_no int, cart_id long, user_id long, product_id long,"
        "date date, price double, quantity long, reason string, load_id string"
    )
)

# Dimension rows that do not fit the warehouse column types.
REJECTED_DIMENSION_ROWS = T.StructType(
    _fields("entity string, source_seq long, id long, column_name string, reason string, load_id string")
)

# The deliveries that changed a user's attributes, each the start of a version.
USER_VERSIONS = T.StructType([*DIM_USERS.fields, T.StructField("from_seq", T.LongType())])
