"""End-to-end request jobs on the stored tables: one row each, reply laws."""

from pyspark.sql import functions as F

from stylestream.plans import assistant_jobs, context_jobs, search_jobs
from stylestream.sources.tables import read_input


def test_recommendations_follow_the_reply_laws(spark, sf001):
    recs = assistant_jobs.recommend_batch(spark, sf001)
    hits = search_jobs.personalized_product_search(spark, sf001)
    ctx = context_jobs.request_context(spark, sf001)
    requests = read_input(spark, sf001, "chat_requests")
    assert recs.count() == requests.count() == recs.select("request_id").distinct().count()
    ordered = hits.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "product_id", "product_name", "price"))), lambda x: x).alias("h")
    )
    rows = recs.join(ordered, "request_id", "left").join(ctx.select("request_id", "profile"), "request_id").collect()
    for r in rows:
        h = r.h or []
        assert r.product_ids == [x.product_id for x in h]
        assert r.reply and r.error is None
        want = h[: max(3, min(5, len(h)))] if len(h) >= 3 else h
        positions = [r.reply.find(f". {x.product_name} for ${x.price!r}") for x in want[:5]]
        assert all(p >= 0 for p in positions) and positions == sorted(positions)
        perks = "perks" in r.reply.lower()
        if r.profile is None:
            assert not perks
        else:
            tier = r.profile.loyalty_tier
            if tier is not None:
                assert tier in r.reply
            if r.profile.first_name is not None:
                assert r.profile.first_name in r.reply
            assert perks == (tier is not None and tier.lower() in ("gold", "platinum"))


def test_prompt_has_two_messages_and_four_sections(spark, sf001):
    prompts = assistant_jobs.chat_prompt(spark, sf001).collect()
    messages = {r.request_id: r.message for r in context_jobs.last_message(spark, sf001).collect()}
    for p in prompts:
        system, user = p.messages
        assert system.role == "system" and user.role == "user"
        assert user.content == messages[p.request_id]
        heads = [system.content.find(h) for h in ("CUSTOMER PROFILE:\n", "TOP CATEGORY INTERESTS:\n", "RECENT BROWSING (last 48h):\n", "MATCHING PRODUCTS:\n")]
        assert all(x > 0 for x in heads) and heads == sorted(heads)


def test_recommendations_with_a_caller_model(spark, sf0001):
    def echo_model():
        # A made-up chat model for the test: repeats the user's message length.
        def chat(messages, options):
            return f"{messages[0]['role']}:{len(messages[-1]['content'])}"

        return chat

    recs = assistant_jobs.recommend_frame(spark, sf0001, model_factory=echo_model).collect()
    requests = read_input(spark, sf0001, "chat_requests")
    assert len(recs) == requests.count() == len({r.request_id for r in recs})
    assert all(r.error is None and r.reply.startswith("system:") for r in recs)
    assert all(len(r.product_ids) == 10 for r in recs)
