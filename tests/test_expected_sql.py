"""Every batch job equals its SQL statement evaluated by DuckDB."""

import pytest

from stylestream.plans import assistant_jobs, context_jobs, interest_jobs, io_jobs, quality_jobs, search_jobs
from stylestream.plans import expected_sql as sql
from tests.rows import assert_same

CASES = [
    (interest_jobs.category_interest_gold, sql.CATEGORY_INTEREST_SQL),
    (interest_jobs.intent_score_events, sql.INTENT_SCORE_SQL),
    (interest_jobs.event_time_parse, sql.EVENT_TIME_SQL),
    (interest_jobs.lookback_events, sql.LOOKBACK_SQL),
    (interest_jobs.silver_enrich_batch, sql.SILVER_SQL),
    (context_jobs.top_categories, sql.TOP_CATEGORIES_SQL),
    (context_jobs.recent_activity, sql.RECENT_ACTIVITY_SQL),
    (context_jobs.last_message, sql.LAST_MESSAGE_SQL),
    (context_jobs.extract_customer_id, sql.EXTRACT_CUSTOMER_ID_SQL),
    (context_jobs.request_scenarios, sql.REQUEST_SCENARIOS_SQL),
    (search_jobs.catalog_key_conflicts, sql.CATALOG_KEY_CONFLICTS_SQL),
    (quality_jobs.profile_key_conflicts, sql.PROFILE_KEY_CONFLICTS_SQL),
    (search_jobs.product_names_disambiguate, sql.PRODUCT_NAMES_SQL),
    (search_jobs.catalog_as_of_version, sql.CATALOG_AS_OF_6_SQL),
    (search_jobs.product_catalog_describe, sql.DESCRIBED_CATALOG_SQL),
    (quality_jobs.clickstream_dedup, sql.DEDUP_SQL),
    (quality_jobs.category_interest_dedup, sql.CATEGORY_INTEREST_DEDUP_SQL),
    (quality_jobs.enrichment_miss_report, sql.ENRICHMENT_MISS_SQL),
    (quality_jobs.clickstream_landing_validation, sql.LANDING_VALIDATION_SQL),
    (io_jobs.table_row_counts, sql.TABLE_ROW_COUNTS_SQL),
    (quality_jobs.number_sessions, sql.NUMBER_SESSIONS_SQL),
    (search_jobs.embed_text_hashing, sql.EMBED_TEXT_HASHING_SQL),
    (search_jobs.product_search_topk, sql.PRODUCT_SEARCH_TOPK_SQL),
    (search_jobs.index_change_plan, sql.INDEX_CHANGE_PLAN_SQL),
    (context_jobs.vibe_query, sql.VIBE_QUERY_SQL),
    (search_jobs.personalized_product_search, sql.PERSONALIZED_SEARCH_SQL),
    (assistant_jobs.profile_block, sql.PROFILE_BLOCK_SQL),
    (assistant_jobs.interest_block, sql.INTEREST_BLOCK_SQL),
    (assistant_jobs.activity_block, sql.ACTIVITY_BLOCK_SQL),
    (context_jobs.top_interest_list, sql.TOP_INTEREST_LIST_SQL),
    (assistant_jobs.product_block, sql.PRODUCT_BLOCK_SQL),
    (context_jobs.recent_facets, sql.RECENT_FACETS_SQL),
    (context_jobs.profile_lookup, sql.PROFILE_LOOKUP_SQL),
    (context_jobs.request_context, sql.REQUEST_CONTEXT_SQL),
    (context_jobs.customer_context_snapshot, sql.CUSTOMER_CONTEXT_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, statement, scale):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, data_dir), statement, data_dir)
