"""Jobs of the product index and search: describe, embed, index, sync, search."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stylestream.functions.embedding import HASH_EMBEDDER_ID, hashed_counts, hashed_embedding
from stylestream.functions.text import last_message_text
from stylestream.operators.catalog import (
    catalog_as_of,
    deciding_changes,
    describe_catalog,
    disambiguate_names,
    index_change_plan as plan_changes,
    key_conflicts,
    table_changes,
)
from stylestream.operators.knn import topk_similar
from stylestream.operators.vector_index import (
    INDEX_PROPERTIES,
    build_index,
    decided_for_version,
    stored_index,
    sync_stored_index,
)
from stylestream.schemas import PRODUCT_COLUMNS, SEARCH_HIT_COLUMNS
from stylestream.session import work_dir
from stylestream.sources.keyed_table import KeyedTable
from stylestream.sources.tables import JsonLog, VersionedTable, read_input, write_new_table

SEARCH_K = 10
AS_OF_VERSION = 6


def product_catalog_describe(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Describe every catalog row and replace the described catalog under ``root`` (a new folder by default)."""
    return store_described_catalog(spark, root or work_dir(spark, "gold_product_catalog"), read_input(spark, data_dir, "product_catalog"))


def store_described_catalog(spark: SparkSession, root: str, products: DataFrame) -> DataFrame:
    """Replace the described catalog under ``root``.

    Earlier versions are kept, so ``described_changes`` can tell what changed.
    """
    return VersionedTable(spark, root).commit(describe_catalog(products))


def described_changes(spark: SparkSession, root: str, first: int, last: int) -> DataFrame:
    """Changes of the described catalog stored under ``root``, version by version after ``first`` up to ``last``.

    Columns of the catalog, ``change_type`` and ``commit_version``.
    """
    table = VersionedTable(spark, root)
    changes = [
        table_changes(table.read_version(v - 1), table.read_version(v)).withColumn("commit_version", F.lit(v).cast("long"))
        for v in range(first + 1, last + 1)
    ]
    return reduce(DataFrame.unionByName, changes)


def sync_index_to_catalog(spark: SparkSession, index_root: str, catalog_root: str, embed=None) -> DataFrame:
    """Apply to the stored index what changed in the described catalog since the version it was built from or last synced to."""
    table = stored_index(spark, index_root)
    for version in range(table.last_number() + 1, VersionedTable(spark, catalog_root).current()["version"] + 1):
        sync_stored_index(table, deciding_changes(described_changes(spark, catalog_root, version - 1, version)), version, embed)
    return table.read()


def embed_text_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse 256-bucket token counts of every distinct product description."""
    texts = describe_catalog(read_input(spark, data_dir, "product_catalog")).select("description").distinct()
    counts = texts.select("description", F.posexplode(hashed_counts("description")).alias("bucket", "count"))
    return counts.where(F.col("count") > 0).select("description", "bucket", "count")


def create_or_get_index(spark: SparkSession, root: str, products: DataFrame, embed=None, embedder_id: str = HASH_EMBEDDER_ID) -> DataFrame:
    """The product index stored under ``root``: reused when it exists.

    A new index writes conflicting keys to ``<root>/conflicts`` and records
    the embedder in the index properties.
    """
    table = stored_index(spark, root)
    if table.exists():
        if table.properties().get("embedder") != embedder_id:
            raise ValueError(f"index at {root} was built by {table.properties().get('embedder')!r}, not {embedder_id!r}")
        return table.read()
    index, conflicts = build_index(products, embed)
    write_new_table(conflicts, f"{root}/conflicts")
    return table.replace(index, {**INDEX_PROPERTIES, "embedder": embedder_id}, number=0)


def product_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed product vector index from the catalog."""
    products = read_input(spark, data_dir, "product_catalog")
    return create_or_get_index(spark, work_dir(spark, "product_index"), products)


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_id values listed more than once in the catalog."""
    return key_conflicts(read_input(spark, data_dir, "product_catalog"))


def product_names_disambiguate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique product names with ``#n`` suffixes for repeats."""
    return disambiguate_names(read_input(spark, data_dir, "product_catalog"))


def catalog_as_of_version(spark: SparkSession, data_dir: str, version: int = AS_OF_VERSION) -> DataFrame:
    """The catalog as it stood after a change-feed version."""
    products = read_input(spark, data_dir, "product_catalog")
    changes = read_input(spark, data_dir, "catalog_changes")
    return catalog_as_of(products, changes, version)


def index_change_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index work each catalog change needs."""
    return plan_changes(read_input(spark, data_dir, "catalog_changes"))


def sync_versions(table: KeyedTable, changes: DataFrame, versions: list[int], embed=None) -> DataFrame:
    """Apply ``versions`` of the change feed to a stored index in order.

    Each sync writes the changed products' rows alone, recorded under the
    version, so a restart skips versions already applied.
    """
    for v in versions:
        if v > table.last_number():
            sync_stored_index(table, decided_for_version(changes, v), v, embed)
    return table.read()


def product_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, then apply every change-feed version in order."""
    products = read_input(spark, data_dir, "product_catalog")
    changes = read_input(spark, data_dir, "catalog_changes")
    root = work_dir(spark, "product_index")
    create_or_get_index(spark, root, products)
    # The list of commit versions is small (one entry per catalog commit).
    versions = sorted(r[0] for r in changes.select("commit_version").distinct().collect())
    return sync_versions(stored_index(spark, root), changes, versions)


def search_index(
    queries: DataFrame,
    index: DataFrame,
    text_col: str = "query_text",
    k: int = SEARCH_K,
    index_rows: int | None = None,
) -> DataFrame:
    """Top-k index products per query text by hashed-token cosine.

    Returns request_id, rank, the payload columns and score.
    """
    spark = queries.sparkSession
    # The query side can be a long plan (context, expansion, embedding); it is
    # stored once so sizing the blocks and scoring do not both recompute it.
    qv = write_new_table(
        queries.select("request_id", hashed_embedding(text_col).alias("vec")), work_dir(spark, "query_vectors")
    )
    iv = index.select("product_id", F.col("embedding").alias("vec"))
    hits = topk_similar(qv, iv, k, "request_id", "product_id", metric="counts", item_rows=index_rows)
    payload = index.select(*PRODUCT_COLUMNS)
    return hits.join(payload, "product_id").select(*SEARCH_HIT_COLUMNS)


def search_stored_index(
    spark: SparkSession,
    root: str,
    queries: DataFrame,
    text_col: str = "query_text",
    k: int = SEARCH_K,
    embed=None,
    embedder_id: str = HASH_EMBEDDER_ID,
) -> DataFrame:
    """Top-k products per query from the stored index at ``root``.

    Queries must be embedded by the model that built the index: the index
    records its embedder, and a different ``embedder_id`` is refused.  With
    the default hashed-token embedder, scores use exact integer counts;
    with a caller's model, cosines of its vectors to six decimals.
    """
    table = stored_index(spark, root)
    built_by = table.properties().get("embedder")
    if built_by != embedder_id:
        raise ValueError(f"index at {root} was built by {built_by!r}; queries embedded by {embedder_id!r} are refused")
    index = table.read()
    if embed is None:
        return search_index(queries, index, text_col, k)
    qv = write_new_table(
        queries.select("request_id", embed(F.col(text_col)).alias("vec")), work_dir(spark, "query_vectors")
    )
    hits = topk_similar(qv, index.select("product_id", F.col("embedding").alias("vec")), k, metric="cosine", decimals=6)
    return hits.join(index.select(*PRODUCT_COLUMNS), "product_id").select(*SEARCH_HIT_COLUMNS)


def build_ivf(spark: SparkSession, index_root: str, clusters: int | None = None) -> dict:
    """Train and store the IVF structure of the index's current version.

    Centroids and each product's cluster are stored beside the index and
    recorded with the index version they belong to, so approximate searches
    reuse them instead of training again.
    """
    import numpy as np

    from stylestream.operators.knn import train_ivf

    table = stored_index(spark, index_root)
    version = table.last_number()
    base = f"{index_root}/ivf-v{version:09d}-{uuid.uuid4().hex[:8]}"
    items = table.read().select("product_id", F.col("embedding").alias("vec"))
    centers, _ = train_ivf(items, "product_id", base, clusters)
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(np.asarray(centers))]
    spark.createDataFrame(rows, "cluster int, center array<double>").write.parquet(f"{base}/centers")
    record = {"index_version": version, "base": base}
    JsonLog(spark, f"{index_root}/_ivf").append(record)
    return record


def search_stored_index_approx(
    spark: SparkSession,
    index_root: str,
    queries: DataFrame,
    text_col: str = "query_text",
    k: int = SEARCH_K,
    probes: int | None = None,
) -> DataFrame:
    """Approximate top-k products per query from the stored index and its IVF.

    The IVF must belong to the index's current version; after a sync, call
    ``build_ivf`` again.
    """
    import numpy as np

    from stylestream.operators.knn import search_ivf

    table = stored_index(spark, index_root)
    if table.properties().get("embedder") != HASH_EMBEDDER_ID:
        raise ValueError(f"index at {index_root} was not built by the hashed-token embedder")
    record = JsonLog(spark, f"{index_root}/_ivf").latest()
    if record is None or record["index_version"] != table.last_number():
        raise ValueError(f"the IVF of {index_root} is missing or older than the index; rebuild it")
    # One row per centroid: about the square root of the number of products.
    centers = np.stack([np.asarray(r.center) for r in spark.read.parquet(f"{record['base']}/centers").orderBy("cluster").collect()])
    assigned = spark.read.parquet(f"{record['base']}/assigned")
    qv = write_new_table(
        queries.select("request_id", hashed_embedding(text_col).alias("vec")), work_dir(spark, "query_vectors")
    )
    hits = search_ivf(qv, assigned, centers, k, "request_id", "product_id", probes)
    return hits.join(table.read().select(*PRODUCT_COLUMNS), "product_id").select(*SEARCH_HIT_COLUMNS)


def catalog_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """The product index of the catalog in ``data_dir`` and an upper bound on
    its row count (the catalog's row count, read from Parquet metadata)."""
    products = read_input(spark, data_dir, "product_catalog")
    index, _ = build_index(products)
    return index, products.count()


def product_search_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products per request for its last message text."""
    index, rows = catalog_index(spark, data_dir)
    req = read_input(spark, data_dir, "chat_requests")
    queries = req.select("request_id", last_message_text("messages").alias("query_text"))
    return search_index(queries, index, index_rows=rows)


def personalized_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best products per request for its customer-aware expanded query."""
    from stylestream.plans.context_jobs import vibe_query

    index, rows = catalog_index(spark, data_dir)
    return search_index(vibe_query(spark, data_dir), index, index_rows=rows)


def dense_vector_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest other vectors of every stored embedding by cosine."""
    emb = read_input(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vec"))
    items = emb.withColumnRenamed("vec_id", "neighbor_id")
    hits = topk_similar(emb, items, 10, "vec_id", "neighbor_id", metric="cosine", exclude_self=True)
    return hits.select("vec_id", "rank", "neighbor_id", "score")


def product_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-10 products per request (IVF), with exact scores."""
    from stylestream.operators.knn import approx_topk_similar

    index, _ = catalog_index(spark, data_dir)
    req = read_input(spark, data_dir, "chat_requests")
    qv = req.select("request_id", hashed_embedding(last_message_text("messages")).alias("vec"))
    iv = index.select("product_id", F.col("embedding").alias("vec"))
    return approx_topk_similar(qv, iv, SEARCH_K, "request_id", "product_id")
