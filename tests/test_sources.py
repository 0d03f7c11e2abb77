"""Sources: JSON array exports, directory ingest and collection scans.

The documents below are made up for the tests.
"""

import json
import os
import tempfile

import pytest

from shopstar.schemas import CART_DOCUMENT, RAW_PRODUCTS
from shopstar.sources.collections import collection_scan

CARTS = [
    {"id": 1, "userId": 7, "products": [{"id": 10, "price": 2.5, "quantity": 2}, {"id": 11, "price": None, "quantity": 1}],
     "total": 5.0, "discountedTotal": 4.5, "totalProducts": 2, "totalQuantity": 3, "transaction_date": 1709596800},
    {"id": 2, "userId": None, "products": [], "total": 0.0, "discountedTotal": 0.0, "totalProducts": 0,
     "totalQuantity": 0, "transaction_date": "05/03/2024"},
]
USERS = [
    {"id": 1, "firstName": "Ana", "lastName": "Lima", "email": "ana@example.test",
     "address": {"city": "Recife", "state": "PE", "country": "Brazil"}},
    {"id": 2, "firstName": "Rui", "lastName": "Melo", "email": "rui@example.test", "address": None},
]


def _write(folder, name, docs):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump(docs, fh)


def test_collection_scan_of_a_missing_collection_is_typed_and_empty(spark):
    df = collection_scan(spark, tempfile.mkdtemp(prefix="empty-"), "raw_products")
    assert df.count() == 0 and df.schema == RAW_PRODUCTS


def test_cart_document_schema_reads_numbers_as_text():
    assert CART_DOCUMENT["transaction_date"].dataType.simpleString() == "string"
