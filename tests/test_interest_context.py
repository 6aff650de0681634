"""Interest, context and prompt blocks on a small table with odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from stylestream.operators.assistant import (
    activity_block,
    interest_block,
    product_block,
    profile_block,
    template_reply,
)
from stylestream.operators.context import (
    attach_context,
    customer_context,
    recent_activity,
    recent_facet,
    top_interest_list,
    vibe_query,
)
from stylestream.operators.enrich import enrich_events
from stylestream.operators.interest import category_interest, interest_totals, top_categories
from tests import fixtures


def silver(spark):
    return enrich_events(fixtures.events(spark), fixtures.products(spark))


def test_gold_scores_ranks_and_null_rules(spark):
    gold = category_interest(silver(spark))
    got = {(r.customer_id, r.category): (r.interest_score, r.event_count, r.last_interaction, r.rank) for r in gold.collect()}
    assert got == {
        ("c_00001", "denim"): (5.0, 1, dt.datetime(2024, 1, 9, 10), 1),
        ("c_00001", "tops"): (5.0, 2, dt.datetime(2024, 1, 8), 1),
        ("c_00001", "swimwear"): (4.0, 1, dt.datetime(2024, 1, 11), 3),
        ("c_00001", "footwear"): (1.25, 1, dt.datetime(2024, 1, 9, 11), 4),
        ("c_00002", "tops"): (1.0, 1, None, 1),
        ("c_00002", "denim"): (None, 1, dt.datetime(2024, 1, 1, 9), 2),
    }


def test_duplicate_catalog_rows_multiply_events(spark):
    doubled = fixtures.products(spark).unionByName(fixtures.products(spark).where("product_id = 'p_00001'"))
    s = enrich_events(fixtures.events(spark), doubled)
    assert s.count() == len(fixtures.EVENTS) + 2


def context(spark):
    s = silver(spark)
    cats = top_categories(interest_totals(s), 5)
    acts = recent_activity(s, fixtures.AS_OF, 48, 20)
    return customer_context(fixtures.profiles(spark), cats, acts)


def test_recent_activity_window_and_order(spark):
    acts = recent_activity(silver(spark), fixtures.AS_OF, 48, 20)
    got = [(r.customer_id, r.position) for r in acts.orderBy("customer_id", "position").collect()]
    ids = [r.product_id for r in acts.orderBy("position").collect()]
    assert got == [("c_00001", i) for i in range(1, 5)]
    assert ids == ["p_09999", "p_00004", "p_00001", "p_00003"]


def test_context_parts_missing_independently(spark):
    ctx = {r.customer_id: r for r in context(spark).collect()}
    assert ctx["c_00002"].profile is None and len(ctx["c_00002"].categories) == 2
    assert ctx["c_00003"].categories is None and ctx["c_00003"].profile.first_name == "Bo"
    a = ctx["c_00001"]
    assert [c.category for c in a.categories] == ["denim", "tops", "swimwear", "footwear"]


def requests(spark):
    rows = [(1, "c_00001"), (2, "c_00003"), (3, "c_00002"), (4, None), (5, "c_99999")]
    return spark.createDataFrame(rows, "request_id long, customer_id string").withColumn(
        "message", F.concat(F.coalesce("customer_id", F.lit("")), F.lit(" jeans"))
    )


def test_vibe_query_and_facets(spark):
    rc = attach_context(requests(spark), context(spark))
    got = {
        r.request_id: r
        for r in rc.select(
            "request_id",
            top_interest_list("categories").alias("interests"),
            recent_facet("activity", "brand").alias("brands"),
            recent_facet("activity", "subcategory").alias("styles"),
            vibe_query("message", "categories", "activity").alias("q"),
        ).collect()
    }
    assert got[1].q == "c_00001 jeans. Interests: denim, tops, swimwear. Brands: Acme, O'Hara. Styles: Boots, Wide Leg, Polo"
    assert got[1].brands == ["Acme", "O'Hara"]
    assert got[4].q == " jeans" and got[4].interests is None and got[4].brands == []
    assert got[5].q == "c_99999 jeans"


def test_prompt_blocks(spark):
    rc = attach_context(requests(spark), context(spark))
    hits = F.array(
        F.struct(
            F.lit("p_00001").alias("product_id"),
            F.lit("Acme Wide Leg").alias("product_name"),
            F.lit("denim").alias("category"),
            F.lit("Wide Leg").alias("subcategory"),
            F.lit("Acme").alias("brand"),
            F.lit(59.5).alias("price"),
            F.lit(0.123456).alias("score"),
        )
    )
    rows = {
        r.request_id: r
        for r in rc.select(
            "request_id",
            profile_block("profile").alias("p"),
            interest_block("categories").alias("i"),
            activity_block("activity").alias("a"),
            product_block(hits).alias("h"),
        ).collect()
    }
    assert rows[1].p == "Name: Ada Lee\nLoyalty tier: gold\nTotal purchases: 4\nLifetime value: $310.4\nLast purchase: 2022-09-09"
    assert rows[2].p.endswith("Last purchase: None")
    assert rows[3].p == "No profile found."
    assert rows[1].i.splitlines()[-1] == "- footwear: score 1.2 (1 events)"
    assert rows[1].a.splitlines()[0] == "- wishlist None (None, $None)"
    assert rows[4].i == "No category data." and rows[4].a == "No recent activity."
    assert rows[1].h == "- Acme Wide Leg by Acme — $59.5 (denim/Wide Leg, match: 0.1235)"


def test_template_reply_laws(spark):
    rc = attach_context(requests(spark), context(spark))
    names = [f"Item {i}" for i in range(7)]
    hit_list = [
        F.struct(F.lit(f"p_{i}").alias("product_id"), F.lit(n).alias("product_name"), F.lit(10.0 + i).alias("price"))
        for i, n in enumerate(names)
    ]
    out = rc.select("request_id", "profile", template_reply("profile", F.array(*hit_list)).alias("reply"),
                    template_reply("profile", F.array(*hit_list[:2])).alias("short"))
    for r in out.collect():
        named = [n for n in names if n in r.reply]
        assert named == names[:5]
        assert all(f"${10.0 + i}" in r.reply for i in range(5))
        assert [n for n in names if n in r.short] == names[:2]
        perks = "perks" in r.reply.lower()
        if r.profile is None:
            assert not perks
        else:
            assert r.profile.first_name in r.reply and r.profile.loyalty_tier in r.reply
            assert perks == (r.profile.loyalty_tier.lower() in ("gold", "platinum"))


def test_single_customer_lookups_match_the_all_customer_rows(spark):
    from stylestream.operators.context import profile_for, recent_activity_for, top_categories_for

    s = silver(spark)
    gold = category_interest(s)
    assert [r.category for r in top_categories_for(gold, "c_00001").collect()] == ["denim", "tops", "swimwear", "footwear"]
    assert [r.product_id for r in recent_activity_for(s, "c_00001", fixtures.AS_OF).collect()] == [
        "p_09999", "p_00004", "p_00001", "p_00003"
    ]
    assert profile_for(fixtures.profiles(spark), "c_00003").first().first_name == "Bo"
    assert profile_for(fixtures.profiles(spark), "c_99999").count() == 0


def test_model_replies_record_errors_and_pass_options(spark):
    from stylestream.operators.assistant import generate_replies

    def flaky_model():
        # A made-up chat model for the test: fails on one request.
        def chat(messages, options):
            text = messages[-1]["content"]
            if "fail" in text:
                raise RuntimeError("model unavailable")
            return f"{text} t={options['temperature']} m={options['max_tokens']} x={options.get('top_p')}"

        return chat

    rows = [(1, [("system", "s"), ("user", "hello")]), (2, [("user", "please fail")]), (3, None)]
    prompts = spark.createDataFrame(rows, "request_id long, messages array<struct<role:string,content:string>>")
    got = {r.request_id: r for r in generate_replies(prompts.where("messages is not null"), flaky_model, {"top_p": 0.9}).collect()}
    assert got[1].reply == "hello t=0.7 m=1024 x=0.9" and got[1].error is None
    assert got[2].reply is None and "model unavailable" in got[2].error
