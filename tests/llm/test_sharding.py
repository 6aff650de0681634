import zlib
from collections import Counter, defaultdict

from stylestream.llm import sharding


def test_stored_documents_fill_shards_alike(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        texts = {r.doc_id: r for r in docs.collect()}
        rows = sharding.shard_places(docs).collect()
        assert len(rows) == len(texts) == len({r.doc_id for r in rows})
        slots, sources = defaultdict(list), defaultdict(Counter)
        for r in rows:
            data = (texts[r.doc_id].text or "").encode()
            assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
            slots[r.shard].append(r.slot)
            sources[texts[r.doc_id].source][r.shard] += 1
        counts = [len(slots[i]) for i in range(24)]
        assert max(counts) - min(counts) <= 1 and all(sorted(x) == list(range(len(x))) for x in slots.values())
        for found in sources.values():
            share = sum(found.values()) / 24
            near = 2 + 2 * len(sources) * share * 24 / len(rows)
            assert all(abs(found[i] - share) <= near for i in range(24))
        assert sorted(map(str, sharding.shard_places(docs.repartition(7)).collect())) == sorted(map(str, rows))


def test_stretches_of_the_order_hold_the_mixture(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'t' as text", "if(id % 3 = 0, 'small', if(id = 1, null, 'large')) as source")
    rows = sorted(sharding.interleave(docs, shards=4).collect(), key=lambda r: (r.shard, r.slot))
    for low in range(0, 6000, 300):
        assert 98 <= sum(r.row.source == "small" for r in rows[low : low + 300]) <= 102


def test_odd_rows_and_few_rows(spark):
    rows = [(None, None, None, 1), (None, None, None, 1), (1, "", "a", 2), (1, "", "a", 2), (2, "x" * 1_000_000, "b", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    found = sharding.interleave(docs, shards=2).collect()
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    assert sorted((r.shard, r.slot) for r in found) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert len({r.shard for r in sharding.interleave(docs, shards=24).collect()}) == 5
    assert sharding.interleave(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows_in_order(spark, tmp_path):
    docs = spark.range(1000).selectExpr("id as doc_id", "concat('text ', id) as text", "id % 7 as source", "5 as slot")
    sharding.write_shards(docs, f"{tmp_path}/shards", shards=5)
    stored = spark.read.parquet(f"{tmp_path}/shards")
    places = {r.row.doc_id: (r.shard, r.slot) for r in sharding.interleave(docs, shards=5).collect()}
    assert {r.doc_id: (r.shard, r.slot) for r in stored.collect()} == places
    for shard in range(5):
        for path in (tmp_path / "shards" / f"shard={shard}").glob("*.parquet"):
            slots = [r.slot for r in spark.read.parquet(str(path)).coalesce(1).collect()]
            assert slots == sorted(slots)
