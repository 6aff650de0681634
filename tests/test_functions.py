import datetime as dt

from pyspark.sql import functions as F

from stylestream.functions.events import intent_score, parse_event_time
from stylestream.functions.text import (
    extract_customer_id,
    fixed_decimals,
    last_message_text,
    product_description,
    py_float,
)
from stylestream.schemas import CHAT_REQUEST_SCHEMA


def one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_event_time_accepts_only_the_declared_layout(spark):
    texts = [
        "2024-01-05 10:11:12",
        "2024-01-05 10:11:12.5",
        "2024-01-05 10:11:12.123456",
        "2024-01-05 10:11:12.1234567",
        "2024-02-30 10:00:00",
        "2024-01-05 25:00:00",
        "2024-01-05T10:11:12",
        "1/14/2024 9:15 PM",
        " 2024-01-05 10:11:12",
        "",
        "junk",
        None,
    ]
    got = one_col(spark, texts, parse_event_time)
    assert got[0] == dt.datetime(2024, 1, 5, 10, 11, 12)
    assert got[1] == dt.datetime(2024, 1, 5, 10, 11, 12, 500000)
    assert got[2] == dt.datetime(2024, 1, 5, 10, 11, 12, 123456)
    assert got[3:] == [None] * 9


def test_intent_score_weights_and_nulls(spark):
    rows = [
        ("add_to_cart", 0),
        ("wishlist", 0),
        ("search", 0),
        ("click", 0),
        ("view", 15),
        ("view", None),
        ("VIEW", 30),
        ("view ", 30),
        ("purchase", 0),
        (None, 0),
    ]
    df = spark.createDataFrame(rows, "event_type string, duration_seconds int")
    got = [r[0] for r in df.select(intent_score()).collect()]
    assert got == [5.0, 4.0, 3.0, 2.0, 1.25, None, 1.0, 1.0, 1.0, 1.0]


def test_product_description_layout(spark):
    rows = [
        ("Acme", "Wide Leg", "denim", 1234.5),
        (None, "Tote", "bags", 1234.5),
        (None, "Boots", "footwear", None),
        ("Zoë & Co.", None, "tops", 0.0),
    ]
    df = spark.createDataFrame(rows, "brand string, subcategory string, category string, price double")
    got = [r[0] for r in df.select(product_description()).collect()]
    assert got == [
        "Acme Wide Leg denim. Category: denim. Subcategory: Wide Leg. Brand: Acme. Price: $1,234.50",
        "Tote bags. Category: bags. Subcategory: Tote. Brand:. Price: $1,234.50",
        "Boots footwear. Category: footwear. Subcategory: Boots. Brand:. Price: $",
        "Zoë & Co. tops. Category: tops. Subcategory:. Brand: Zoë & Co.. Price: $0.00",
    ]


def test_customer_id_extraction(spark):
    texts = [
        "abc_000139",
        "c_000421 please",
        "C_00042",
        "c_0042 x",
        "member c_٠٠٨٠٣ here",
        "c_00001 and c_00002",
        "\t c_00007\t",
        "",
        None,
    ]
    got = one_col(spark, texts, extract_customer_id)
    assert got == [
        "c_00013",
        "c_00042",
        None,
        None,
        "c_٠٠٨٠٣",
        "c_00001",
        "c_00007",
        None,
        None,
    ]


def test_last_message_whatever_the_role(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), [("user", "hi"), ("assistant", "last one")]),
        (2, dt.datetime(2024, 1, 1), []),
        (3, dt.datetime(2024, 1, 1), None),
        (4, dt.datetime(2024, 1, 1), [("user", None)]),
        (5, dt.datetime(2024, 1, 1), [("system", "  spaced ✨ ")]),
    ]
    df = spark.createDataFrame(rows, CHAT_REQUEST_SCHEMA)
    got = [r[0] for r in df.orderBy("request_id").select(last_message_text()).collect()]
    assert got == ["last one", "", "", "", "  spaced ✨ "]


def test_number_rendering_matches_python(spark):
    values = [59.5, 20.0, 1234.5, 310.4, 0.0, 0.1, 4999.99, 1e-3, 123456.789, None]
    got = one_col(spark, values, py_float, "double")
    assert got == [repr(v) if v is not None else "None" for v in values]
    ones = one_col(spark, [1.25, 5.0, 0.75, 2.35, 1601.9666666666667, None], lambda c: fixed_decimals(c, 1), "double")
    assert ones == ["1.2", "5.0", "0.8", f"{2.35:.1f}", "1602.0", "None"]


def test_last_turn_ignores_unnumbered_turns(spark):
    from stylestream.operators.context import last_turns

    # Made-up conversation turns.
    rows = [
        (1, 0, "user", "hello"),
        (1, 1, "assistant", "hi there"),
        (1, None, "user", "late text without a turn"),
        (2, 0, "user", None),
        (3, None, "user", "no numbered turn"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.role, r.text) for r in last_turns(df).collect()}
    assert got == {1: ("assistant", "hi there"), 2: ("user", ""), 3: (None, "")}


def test_number_rendering_matches_python_on_random_values(spark):
    import random

    rng = random.Random(11)
    values = [rng.uniform(0.001, 9_999_999.0) for _ in range(3000)]
    values += [round(rng.uniform(0, 5000), 2) for _ in range(3000)]
    values += [rng.randint(0, 100000) / 100 for _ in range(2000)]
    got = one_col(spark, values, py_float, "double")
    mismatches = [(v, g) for v, g in zip(values, got) if g != repr(v)]
    assert not mismatches, mismatches[:5]
    ones = one_col(spark, values, lambda c: fixed_decimals(c, 1), "double")
    assert [o for o, v in zip(ones, values) if o != f"{v:.1f}"] == []


def test_hashed_counts_rules(spark):
    from stylestream.functions.embedding import count_vector, hashed_counts, token_bucket

    texts = ["Blue DENIM blue", "blue denim BLUE", "!!! ééé —", "café au lait", None, ""]
    got = one_col(spark, texts, hashed_counts)
    assert got[0] == got[1]
    assert sum(got[2]) == 0 and sum(got[4]) == 0 and sum(got[5]) == 0
    assert got[0][token_bucket("blue")] >= 2 and sum(got[0]) == 3
    # Accented letters split tokens: "café" gives the token "caf".
    assert got[3] == list(count_vector("caf au lait"))
