"""Small hand-made tables with odd rows (invented for the tests)."""

from __future__ import annotations

import datetime as dt

from stylestream.schemas import CLICKSTREAM_EVENT_SCHEMA, PRODUCT_SCHEMA, PROFILE_SCHEMA

PRODUCTS = [
    ("p_00001", "Acme Wide Leg", "denim", "Wide Leg", "Acme", 59.5),
    ("p_00002", "Acme Wide Leg #1", "denim", "Wide Leg", "Acme", 1234.5),
    ("p_00003", "O'Hara Polo", "tops", "Polo", "O'Hara", 20.0),
    ("p_00004", "Plain Boots", "footwear", "Boots", None, None),
]

PROFILES = [
    ("c_00001", "ada.lee1@example.com", "Ada", "Lee", dt.date(2022, 3, 1), "gold", 4, 310.4, dt.date(2022, 9, 9)),
    ("c_00003", "bo.kim3@example.com", "Bo", "Kim", dt.date(2023, 1, 15), "bronze", 0, 0.0, None),
]

EVENTS = [
    ("e_000001", "c_00001", "s_c_00001_0000", "add_to_cart", "p_00001", "denim", "2024-01-09 10:00:00", 0),
    ("e_000002", "c_00001", "s_c_00001_0000", "search", "p_00003", "tops", "2024-01-08 00:00:00", 0),
    ("e_000003", "c_00001", "s_c_00001_0000", "click", "p_00003", "tops", "2024-01-07 23:59:59", 0),
    ("e_000004", "c_00001", "s_c_00001_0001", "view", "p_00004", "footwear", "2024-01-09 11:00:00", 15),
    ("e_000005", "c_00001", "s_c_00001_0001", "wishlist", "p_09999", "swimwear", "2024-01-11 00:00:00", 0),
    ("e_000006", "c_00002", "s_c_00002_0000", "view", "p_00001", "denim", "2024-01-01 09:00:00", None),
    ("e_000007", "c_00002", "s_c_00002_0000", "VIEW", "p_00002", "tops", "junk", 30),
]

AS_OF = dt.datetime(2024, 1, 10, 0, 0, 0)


def products(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)


def profiles(spark):
    return spark.createDataFrame(PROFILES, PROFILE_SCHEMA)


def events(spark):
    return spark.createDataFrame(EVENTS, CLICKSTREAM_EVENT_SCHEMA)
