"""SQL statements of what the batch jobs compute, over the input tables.

Each constant is one DuckDB-dialect query over the input tables registered as
views under their names (clickstream, product_catalog, customer_profiles,
catalog_changes, chat_requests, conversations, embeddings).  The test suite
runs them with DuckDB and compares the rows with the Spark jobs, which are
written independently with the DataFrame API.
"""

# Rows of real landing files: the bronze table.
LANDED_EVENTS_SQL = """
SELECT event_id, customer_id, session_id, event_type, product_id, category, "timestamp", duration_seconds,
       file_name, arrived_at
FROM clickstream
WHERE regexp_full_match(file_name, 'clickstream_events.*\\.csv')
"""

# Readable event time: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
EVENT_TIME_EXPR = (
    "CASE WHEN regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
    "THEN try_cast(\"timestamp\" AS TIMESTAMP) END"
)

# Intent score in sixtieths of a point.
SIXTIETHS_EXPR = """CASE WHEN event_type = 'add_to_cart' THEN 300 WHEN event_type = 'wishlist' THEN 240
 WHEN event_type = 'search' THEN 180 WHEN event_type = 'click' THEN 120
 WHEN event_type = 'view' THEN 60 + duration_seconds ELSE 60 END"""

SILVER_SQL = f"""
SELECT b.event_id, b.customer_id, b.event_type, b.product_id, p.product_name, b.category, p.subcategory, p.brand,
       p.price, {EVENT_TIME_EXPR.replace('"timestamp"', 'b."timestamp"')} AS event_timestamp, b.duration_seconds, b.session_id
FROM ({LANDED_EVENTS_SQL}) b LEFT JOIN product_catalog p ON b.product_id = p.product_id
"""

CATEGORY_INTEREST_SQL = f"""
WITH agg AS (
  SELECT customer_id, category, CAST(sum({SIXTIETHS_EXPR}) AS DOUBLE) / 60.0 AS interest_score,
         count(*) AS event_count, max(event_timestamp) AS last_interaction
  FROM ({SILVER_SQL}) s GROUP BY customer_id, category)
SELECT customer_id, category, interest_score, event_count, last_interaction,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY interest_score DESC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""

INTENT_SCORE_SQL = f"""
SELECT event_id, event_type, duration_seconds, CAST({SIXTIETHS_EXPR} AS DOUBLE) / 60.0 AS intent_score
FROM ({LANDED_EVENTS_SQL}) b
"""

EVENT_TIME_SQL = f"""SELECT event_id, "timestamp", {EVENT_TIME_EXPR} AS event_timestamp FROM clickstream"""

LOOKBACK_SQL = f"""
SELECT * FROM ({SILVER_SQL}) s
WHERE event_timestamp >= TIMESTAMP '2024-01-29 00:00:00' - INTERVAL 48 HOUR
"""

BRONZE_SQL = f"""
SELECT event_id, customer_id, session_id, event_type, product_id, category, "timestamp", duration_seconds
FROM ({LANDED_EVENTS_SQL}) b
"""

TOP_CATEGORIES_SQL = f"""
SELECT customer_id, CAST(position AS INTEGER) AS position, category, interest_score, event_count, last_interaction
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY interest_score DESC NULLS LAST, category ASC NULLS LAST) AS position
      FROM ({CATEGORY_INTEREST_SQL}) g WHERE customer_id IS NOT NULL) t
WHERE position <= 5
"""

RECENT_ACTIVITY_SQL = f"""
SELECT customer_id, CAST(position AS INTEGER) AS position, event_type, product_id, product_name, category,
       subcategory, brand, price, event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_timestamp DESC, event_id DESC,
        event_type ASC NULLS FIRST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
        category ASC NULLS FIRST, subcategory ASC NULLS FIRST, brand ASC NULLS FIRST, price ASC NULLS FIRST) AS position
      FROM ({LOOKBACK_SQL}) l WHERE customer_id IS NOT NULL) t
WHERE position <= 20
"""

LAST_MESSAGE_SQL = """
SELECT request_id, coalesce(messages[len(messages)].content, '') AS message FROM chat_requests
"""

# First `c_` + five Unicode decimal digits in the last message.
EXTRACT_CUSTOMER_ID_SQL = f"""
SELECT request_id, nullif(regexp_extract(message, 'c_\\p{{Nd}}{{5}}'), '') AS customer_id
FROM ({LAST_MESSAGE_SQL}) m
"""

REQUEST_SCENARIOS_SQL = f"""
SELECT r.request_id, r.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'no_id'
            WHEN EXISTS (SELECT 1 FROM customer_profiles p WHERE p.customer_id = r.customer_id) THEN 'known_id'
            ELSE 'unknown_id' END AS scenario
FROM ({EXTRACT_CUSTOMER_ID_SQL}) r
"""

CATALOG_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT product_id, product_name, category, subcategory, brand, price, count(*) AS n
           FROM product_catalog GROUP BY ALL)
SELECT product_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants, min(price) AS min_price, max(price) AS max_price
FROM v GROUP BY product_id HAVING sum(n) > 1
"""

PROFILE_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT customer_id, email, first_name, last_name, signup_date, loyalty_tier, total_purchases, ltv,
                  last_purchase_date, count(*) AS n FROM customer_profiles GROUP BY ALL)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants,
       coalesce(list_sort(list_distinct(list(loyalty_tier) FILTER (WHERE loyalty_tier IS NOT NULL))), []) AS tiers
FROM v GROUP BY customer_id HAVING sum(n) > 1
"""

PRODUCT_NAMES_SQL = """
SELECT product_id, product_name,
       CASE WHEN n = 0 THEN product_name ELSE product_name || ' #' || CAST(n AS VARCHAR) END AS unique_name
FROM (SELECT product_id, product_name,
             row_number() OVER (PARTITION BY product_name ORDER BY product_id) - 1 AS n
      FROM (SELECT DISTINCT product_id, product_name FROM product_catalog) d) t
"""

CATALOG_AS_OF_6_SQL = """
WITH decided AS (
  SELECT product_id, arg_max(change_type, commit_version) AS change_type,
         arg_max(struct_pack(product_name, category, subcategory, brand, price), commit_version) AS img
  FROM catalog_changes WHERE change_type <> 'update_preimage' AND commit_version <= 6
  GROUP BY product_id)
SELECT product_id, product_name, category, subcategory, brand, price FROM product_catalog
WHERE product_id NOT IN (SELECT product_id FROM decided)
UNION ALL
SELECT product_id, img.product_name, img.category, img.subcategory, img.brand, img.price FROM decided
WHERE change_type IN ('insert', 'update_postimage')
"""

# Description sentence of a product row (price with thousands separators).
DESCRIPTION_EXPR = """concat_ws('. ',
  concat_ws(' ', brand, subcategory, category),
  CASE WHEN category IS NULL THEN 'Category:' ELSE 'Category: ' || category END,
  CASE WHEN subcategory IS NULL THEN 'Subcategory:' ELSE 'Subcategory: ' || subcategory END,
  CASE WHEN brand IS NULL THEN 'Brand:' ELSE 'Brand: ' || brand END,
  'Price: $' || coalesce(format('{:,.2f}', price), ''))"""

DESCRIBED_CATALOG_SQL = f"""
SELECT product_id, product_name, category, subcategory, brand, price, {DESCRIPTION_EXPR} AS description
FROM product_catalog
"""

DEDUP_SQL = f"""
SELECT event_id, b.customer_id, b.session_id, b.event_type, b.product_id, b.category, b."timestamp",
       b.duration_seconds, b.file_name, b.arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, customer_id NULLS FIRST,
        session_id NULLS FIRST, event_type NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
        "timestamp" NULLS FIRST, duration_seconds NULLS FIRST, file_name NULLS FIRST) AS rn
      FROM ({LANDED_EVENTS_SQL}) l) b
WHERE rn = 1
"""

CATEGORY_INTEREST_DEDUP_SQL = f"""
WITH agg AS (
  SELECT customer_id, category, CAST(sum({SIXTIETHS_EXPR}) AS DOUBLE) / 60.0 AS interest_score,
         count(*) AS event_count, max({EVENT_TIME_EXPR}) AS last_interaction
  FROM ({DEDUP_SQL}) d GROUP BY customer_id, category)
SELECT *, CAST(rank() OVER (PARTITION BY customer_id ORDER BY interest_score DESC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""

ENRICHMENT_MISS_SQL = f"""
SELECT product_id, count(*) AS events, count(DISTINCT nullif(customer_id, '')) AS customers,
       min({EVENT_TIME_EXPR}) AS first_seen, max({EVENT_TIME_EXPR}) AS last_seen
FROM ({LANDED_EVENTS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = b.product_id)
GROUP BY product_id
"""

LANDING_VALIDATION_SQL = f"""
SELECT file_name, regexp_full_match(file_name, 'clickstream_events.*\\.csv') AS accepted, max(arrived_at) AS arrived_at,
       count(*) AS rows,
       count(*) FILTER (WHERE {EVENT_TIME_EXPR} IS NULL) AS bad_time,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id = '') AS no_customer,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'click', 'add_to_cart', 'wishlist', 'search')) AS odd_type,
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product_catalog)) AS unknown_product,
       count(*) - count(DISTINCT event_id) AS repeated_ids
FROM clickstream GROUP BY file_name
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'clickstream' AS table_name, count(*) AS rows FROM clickstream
UNION ALL SELECT 'product_catalog', count(*) FROM product_catalog
UNION ALL SELECT 'customer_profiles', count(*) FROM customer_profiles
UNION ALL SELECT 'catalog_changes', count(*) FROM catalog_changes
UNION ALL SELECT 'chat_requests', count(*) FROM chat_requests
"""

NUMBER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT event_id, customer_id, {EVENT_TIME_EXPR} AS event_timestamp FROM ({LANDED_EVENTS_SQL}) b
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND {EVENT_TIME_EXPR} IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NOT NULL
                  AND event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_timestamp, event_id))
SELECT event_id, customer_id, event_timestamp,
       's_' || customer_id || '_' || lpad(CAST(sum(s) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR), 4, '0') AS session
FROM f
"""

# Hashed token counts of every distinct description.
EMBED_TEXT_HASHING_SQL = f"""
WITH d AS (SELECT DISTINCT {DESCRIPTION_EXPR} AS description FROM product_catalog),
t AS (SELECT description, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS tok FROM d)
SELECT description, CAST(CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 256 AS INTEGER) AS bucket,
       CAST(count(*) AS INTEGER) AS count
FROM t GROUP BY description, bucket
"""

# Exact top-10 search by hashed-token cosine; {queries} is a query giving
# (request_id, query_text).
SEARCH_TOPK_TEMPLATE = f"""
WITH v AS (SELECT product_id, {DESCRIPTION_EXPR} AS description, product_name, category, subcategory, brand, price,
                  count(*) OVER (PARTITION BY product_id) AS n_rows,
                  count(*) OVER (PARTITION BY product_id, product_name, category, subcategory, brand, price) AS n_same
           FROM product_catalog),
idx AS (SELECT DISTINCT product_id, description, product_name, category, subcategory, brand, price FROM v
        WHERE n_rows = n_same),
ptok AS (SELECT product_id, CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 256 AS bucket, count(*) AS c
         FROM (SELECT product_id, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS tok FROM idx) x
         GROUP BY ALL),
q AS ({{queries}}),
qtok AS (SELECT request_id, CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 256 AS bucket, count(*) AS c
         FROM (SELECT request_id, unnest(regexp_extract_all(lower(query_text), '[a-z0-9]+')) AS tok FROM q) x
         GROUP BY ALL),
pn AS (SELECT product_id, sum(c * c) AS n FROM ptok GROUP BY product_id),
qn AS (SELECT request_id, sum(c * c) AS n FROM qtok GROUP BY request_id),
dots AS (SELECT qtok.request_id, ptok.product_id, sum(qtok.c * ptok.c) AS dot
         FROM qtok JOIN ptok USING (bucket) GROUP BY ALL),
scored AS (
  SELECT q.request_id, idx.product_id, idx.product_name, idx.category, idx.subcategory, idx.brand, idx.price,
         CASE WHEN coalesce(qn.n, 0) = 0 OR coalesce(pn.n, 0) = 0 THEN 0.0
              ELSE coalesce(dots.dot, 0) / sqrt(CAST(qn.n * pn.n AS DOUBLE)) END AS score,
         CASE WHEN coalesce(pn.n, 0) = 0 THEN 0.0
              ELSE CAST(coalesce(dots.dot, 0) * coalesce(dots.dot, 0) AS DOUBLE) / CAST(pn.n AS DOUBLE) END AS strength
  FROM q CROSS JOIN idx
  LEFT JOIN qn ON qn.request_id = q.request_id
  LEFT JOIN pn ON pn.product_id = idx.product_id
  LEFT JOIN dots ON dots.request_id = q.request_id AND dots.product_id = idx.product_id)
SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, category, subcategory, brand, price, score
FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY strength DESC, product_id) AS rank FROM scored) r
WHERE rank <= 10
"""

# Exact top-10 search for each request's last message.
PRODUCT_SEARCH_TOPK_SQL = SEARCH_TOPK_TEMPLATE.replace(
    "{queries}", "SELECT request_id, coalesce(messages[len(messages)].content, '') AS query_text FROM chat_requests"
)

# Index work per change: insert, delete, or for an update re-embed when the
# description changes, payload update when another column changes, else none.
INDEX_CHANGE_PLAN_SQL = f"""
WITH d AS (SELECT *, {DESCRIPTION_EXPR} AS description FROM catalog_changes),
k AS (
  SELECT commit_version, product_id,
         bool_or(change_type = 'insert') AS ins, bool_or(change_type = 'delete') AS del,
         max(description) FILTER (WHERE change_type = 'update_preimage') AS pre_d,
         max(description) FILTER (WHERE change_type = 'update_postimage') AS post_d,
         max(struct_pack(product_name, category, subcategory, brand, price)) FILTER (WHERE change_type = 'update_preimage') AS pre,
         max(struct_pack(product_name, category, subcategory, brand, price)) FILTER (WHERE change_type = 'update_postimage') AS post
  FROM d GROUP BY commit_version, product_id)
SELECT commit_version, product_id,
       CASE WHEN ins THEN 'insert' WHEN del THEN 'delete'
            WHEN pre_d IS DISTINCT FROM post_d THEN 'reembed'
            WHEN pre IS DISTINCT FROM post THEN 'payload_update' ELSE 'no_op' END AS action
FROM k
"""

# Catalog after change-feed version 12, and silver joined to it.
CATALOG_AS_OF_12_SQL = CATALOG_AS_OF_6_SQL.replace("commit_version <= 6", "commit_version <= 12")

SILVER_AFTER_CHANGES_SQL = SILVER_SQL.replace(
    "LEFT JOIN product_catalog p", f"LEFT JOIN ({CATALOG_AS_OF_12_SQL}) p"
)

# Each request's message expanded with its member's top three categories and
# up to five distinct brands and styles of the ten newest recent events.
VIBE_QUERY_SQL = f"""
WITH r AS (
  SELECT m.request_id, m.message, e.customer_id
  FROM ({LAST_MESSAGE_SQL}) m JOIN ({EXTRACT_CUSTOMER_ID_SQL}) e USING (request_id)),
cats AS (
  SELECT customer_id, string_agg(category, ', ' ORDER BY position) AS interests
  FROM ({TOP_CATEGORIES_SQL}) t WHERE position <= 3 AND category IS NOT NULL GROUP BY customer_id),
act AS (SELECT * FROM ({RECENT_ACTIVITY_SQL}) a WHERE position <= 10),
b AS (SELECT customer_id, brand, min(position) AS p FROM act WHERE brand IS NOT NULL AND brand <> '' GROUP BY ALL),
bs AS (SELECT customer_id, string_agg(brand, ', ' ORDER BY p) AS brands
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p) AS n FROM b) x WHERE n <= 5
       GROUP BY customer_id),
st AS (SELECT customer_id, subcategory, min(position) AS p FROM act
       WHERE subcategory IS NOT NULL AND subcategory <> '' GROUP BY ALL),
ss AS (SELECT customer_id, string_agg(subcategory, ', ' ORDER BY p) AS styles
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p) AS n FROM st) x WHERE n <= 5
       GROUP BY customer_id)
SELECT r.request_id,
       concat_ws('. ', r.message, 'Interests: ' || cats.interests, 'Brands: ' || bs.brands, 'Styles: ' || ss.styles) AS query_text
FROM r LEFT JOIN cats USING (customer_id) LEFT JOIN bs USING (customer_id) LEFT JOIN ss USING (customer_id)
"""

PERSONALIZED_SEARCH_SQL = SEARCH_TOPK_TEMPLATE.replace("{queries}", VIBE_QUERY_SQL)

# The profile picked for a member listed more than once: the smallest row by
# its other columns, NULL first.
ONE_PROFILE_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY email NULLS FIRST, first_name NULLS FIRST,
    last_name NULLS FIRST, signup_date NULLS FIRST, loyalty_tier NULLS FIRST, total_purchases NULLS FIRST,
    ltv NULLS FIRST, last_purchase_date NULLS FIRST) AS n
  FROM customer_profiles) p WHERE n = 1
"""

REQUEST_IDS_SQL = f"""
SELECT m.request_id, m.message, e.customer_id
FROM ({LAST_MESSAGE_SQL}) m JOIN ({EXTRACT_CUSTOMER_ID_SQL}) e USING (request_id)
"""

# Five profile lines per request, or a fallback line.
PROFILE_BLOCK_SQL = f"""
SELECT r.request_id,
  CASE WHEN p.customer_id IS NULL THEN 'No profile found.' ELSE
    'Name: ' || coalesce(p.first_name, 'None') || ' ' || coalesce(p.last_name, 'None') || chr(10) ||
    'Loyalty tier: ' || coalesce(p.loyalty_tier, 'None') || chr(10) ||
    'Total purchases: ' || coalesce(CAST(p.total_purchases AS VARCHAR), 'None') || chr(10) ||
    'Lifetime value: $' || coalesce(CAST(p.ltv AS VARCHAR), 'None') || chr(10) ||
    'Last purchase: ' || coalesce(CAST(p.last_purchase_date AS VARCHAR), 'None') END AS block
FROM ({REQUEST_IDS_SQL}) r LEFT JOIN ({ONE_PROFILE_SQL}) p USING (customer_id)
"""

# One line per top category, score to one decimal.
INTEREST_BLOCK_SQL = f"""
WITH lines AS (
  SELECT customer_id, string_agg('- ' || coalesce(category, 'None') || ': score ' ||
    coalesce(format('{{:.1f}}', interest_score), 'None') || ' (' || event_count || ' events)', chr(10) ORDER BY position) AS block
  FROM ({TOP_CATEGORIES_SQL}) t GROUP BY customer_id)
SELECT r.request_id, coalesce(l.block, 'No category data.') AS block
FROM ({REQUEST_IDS_SQL}) r LEFT JOIN lines l USING (customer_id)
"""

# One line per recent event, the newest ten.
ACTIVITY_BLOCK_SQL = f"""
WITH lines AS (
  SELECT customer_id, string_agg('- ' || coalesce(event_type, 'None') || ' ' || coalesce(product_name, 'None') ||
    ' (' || coalesce(brand, 'None') || ', $' || coalesce(CAST(price AS VARCHAR), 'None') || ')', chr(10) ORDER BY position) AS block
  FROM ({RECENT_ACTIVITY_SQL}) a WHERE position <= 10 GROUP BY customer_id)
SELECT r.request_id, coalesce(l.block, 'No recent activity.') AS block
FROM ({REQUEST_IDS_SQL}) r LEFT JOIN lines l USING (customer_id)
"""

TOP_INTEREST_LIST_SQL = f"""
WITH cats AS (
  SELECT customer_id, string_agg(category, ', ' ORDER BY position) AS interests
  FROM ({TOP_CATEGORIES_SQL}) t WHERE position <= 3 AND category IS NOT NULL GROUP BY customer_id)
SELECT r.request_id, cats.interests FROM ({REQUEST_IDS_SQL}) r LEFT JOIN cats USING (customer_id)
"""

# One line per retrieved product, in rank order, with a four-decimal score.
PRODUCT_BLOCK_SQL = f"""
WITH lines AS (
  SELECT request_id, string_agg('- ' || coalesce(product_name, 'None') || ' by ' || coalesce(brand, 'None') ||
    ' — $' || coalesce(CAST(price AS VARCHAR), 'None') || ' (' || coalesce(category, 'None') || '/' ||
    coalesce(subcategory, 'None') || ', match: ' || format('{{:.4f}}', score) || ')', chr(10) ORDER BY rank) AS block
  FROM ({PERSONALIZED_SEARCH_SQL}) h GROUP BY request_id)
SELECT c.request_id, coalesce(l.block, 'No matching products found.') AS block
FROM chat_requests c LEFT JOIN lines l USING (request_id)
"""

# Distinct recent brands and styles (first five, newest first) per request.
RECENT_FACETS_SQL = f"""
WITH act AS (SELECT * FROM ({RECENT_ACTIVITY_SQL}) a WHERE position <= 10),
b AS (SELECT customer_id, brand, min(position) AS p FROM act WHERE brand IS NOT NULL AND brand <> '' GROUP BY ALL),
bl AS (SELECT customer_id, list(brand ORDER BY p) AS brands
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p) AS n FROM b) x WHERE n <= 5 GROUP BY ALL),
st AS (SELECT customer_id, subcategory, min(position) AS p FROM act
       WHERE subcategory IS NOT NULL AND subcategory <> '' GROUP BY ALL),
sl AS (SELECT customer_id, list(subcategory ORDER BY p) AS styles
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY p) AS n FROM st) x WHERE n <= 5 GROUP BY ALL)
SELECT r.request_id, coalesce(bl.brands, []) AS brands, coalesce(sl.styles, []) AS styles
FROM ({REQUEST_IDS_SQL}) r LEFT JOIN bl USING (customer_id) LEFT JOIN sl USING (customer_id)
"""

# The named member's profile for every request with a known id.
PROFILE_LOOKUP_SQL = f"""
SELECT r.request_id, p.customer_id, p.email, p.first_name, p.last_name, p.signup_date, p.loyalty_tier,
       p.total_purchases, p.ltv, p.last_purchase_date
FROM ({REQUEST_IDS_SQL}) r JOIN ({ONE_PROFILE_SQL}) p USING (customer_id)
"""

# Per-customer context parts, as structs and position-ordered lists.
CONTEXT_PARTS_SQL = f"""
WITH prof AS (
  SELECT customer_id, struct_pack(first_name := first_name, last_name := last_name, signup_date := signup_date,
    loyalty_tier := loyalty_tier, total_purchases := total_purchases, ltv := ltv,
    last_purchase_date := last_purchase_date) AS profile
  FROM ({ONE_PROFILE_SQL}) p),
cats AS (
  SELECT customer_id, list(struct_pack(category := category, interest_score := interest_score,
    event_count := event_count, last_interaction := last_interaction) ORDER BY position) AS categories
  FROM ({TOP_CATEGORIES_SQL}) t GROUP BY customer_id),
acts AS (
  SELECT customer_id, list(struct_pack(event_type := event_type, product_id := product_id,
    product_name := product_name, category := category, subcategory := subcategory, brand := brand,
    price := price, event_timestamp := event_timestamp) ORDER BY position) AS activity
  FROM ({RECENT_ACTIVITY_SQL}) a GROUP BY customer_id)
SELECT coalesce(prof.customer_id, cats.customer_id, acts.customer_id) AS customer_id, profile, categories, activity
FROM prof FULL JOIN cats USING (customer_id) FULL JOIN acts USING (customer_id)
"""

REQUEST_CONTEXT_SQL = f"""
SELECT r.request_id, r.customer_id, c.profile, coalesce(c.categories, []) AS categories,
       coalesce(c.activity, []) AS activity
FROM ({REQUEST_IDS_SQL}) r LEFT JOIN ({CONTEXT_PARTS_SQL}) c USING (customer_id)
"""

CUSTOMER_CONTEXT_SNAPSHOT_SQL = f"""
SELECT m.customer_id, c.profile, coalesce(c.categories, []) AS categories, coalesce(c.activity, []) AS activity
FROM (SELECT DISTINCT customer_id FROM customer_profiles) m LEFT JOIN ({CONTEXT_PARTS_SQL}) c USING (customer_id)
"""
