import re
from collections import Counter, defaultdict

import pytest

from stylestream.llm import mixing


def expected_targets(sizes: dict, share=1.5, limit=2.0, weights=(3, 1, 2)) -> dict:
    """Share out by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: limit * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if target[s] > limit * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, None: 100}, {"a": 10, "B": 1000, "\xe9": 5, "": 40, None: 70}, {"a": 0, "b": 8}, {"one": 5}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(expected_targets(sizes))


def test_documents_of_the_stored_tables(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        rows = mixing.taken_words(docs).collect()
        texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
        assert len(rows) == len(texts) and rows[0].source_size > 0
        sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
        for r in rows:
            source, size = texts[r.doc_id]
            assert r["size"] == size and r.taken <= 2 * size and (not size or r.taken % size == 0)
            sizes[source] += size
            taken[source] += r.taken
            largest[source] = max(largest[source], size)
        targets = expected_targets(sizes)
        for r in rows:
            source = texts[r.doc_id][0]
            assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        for source, words in taken.items():
            assert abs(words - targets[source]) <= 1.5 * largest[source]
        assert sorted(mixing.taken_words(docs.repartition(5)).collect()) == sorted(rows)


def test_odd_rows_clashing_names_and_copies(spark):
    rows = [(1, "a b", "s", 1), (1, "a b", "s", 1), (2, None, "s", 2), (3, "", None, 3), (4, "w " * 50_000, None, 4), (5, "x", "only", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect())
    assert max(copies[i] for i in (2, 3, 4, 5)) <= 2 and copies[1] <= 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0
