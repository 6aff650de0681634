import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stylestream.llm import shingle_join


def shingles(text: str | None, n: int = 3) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


def expected(texts: dict, n: int = 3, percent: int = 90) -> dict:
    """Compare all pairs."""
    sets = {k: shingles(t, n) for k, t in texts.items()}
    root = {k: k for k in texts}
    find = lambda k: k if root[k] == k else find(root[k])
    keys = sorted(sets, key=lambda k: len(sets[k]))
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if 100 * len(sets[a]) < percent * len(sets[b]):
                break
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def edited_texts() -> dict:
    """Made-up texts of 1 to 700 words with chains of small edits around the threshold, copies and odd rows."""
    pick, texts = random.Random(11), {0: None, 1: "", 2: " \n", 3: "A b", 4: "a B", 5: "b a", 6: "a b c", 7: "\xc9 x y", 8: "\xe9 x y"}
    for size in [*range(8, 40), 60, 90, 150, 300, 700]:
        for _ in range(3):
            words = [f"w{pick.randint(0, 400)}" for _ in range(size)]
            for _ in range(4):
                texts[len(texts)] = " ".join(words)
                words = list(words)
                for _ in range(max(1, round(size * pick.uniform(0, 0.03)))):
                    words[pick.randrange(len(words))] = f"w{pick.randint(0, 400)}"
                del words[pick.randrange(len(words))]
    for size in range(3, 60):
        start = " ".join(f"s{size}-{i}" for i in range(size))
        texts |= {len(texts): start, len(texts) + 1: f"{start} more"}
    return texts


def test_components_equal_comparing_all_pairs(spark, sf0001, odd_dir):
    made_up = spark.createDataFrame(list(edited_texts().items()), "doc_id long, text string")
    for docs in (made_up, spark.read.parquet(f"{sf0001}/documents.parquet"), spark.read.parquet(f"{odd_dir}/documents.parquet")):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
        assert found == expected({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})


def test_other_lengths_and_thresholds(spark):
    docs = spark.createDataFrame(list(edited_texts().items()), "doc_id long, text string")
    found = shingle_join.similar_documents(docs, n=5, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(edited_texts(), 5, 80)


def test_split_groups_give_the_same_components(spark, monkeypatch):
    docs = spark.createDataFrame(list(edited_texts().items()), "doc_id long, text string").where("doc_id > 300")
    whole = sorted(shingle_join.similar_documents(docs).collect())
    monkeypatch.setattr(shingle_join, "GROUP_WORDS", 500)
    assert sorted(shingle_join.similar_documents(docs).collect()) == whole


@pytest.mark.parametrize("seed", range(4))
def test_tree_finds_every_linked_set(seed):
    pick = np.random.default_rng(seed)
    base = pick.choice(10**6, 60, replace=False).astype(np.uint64)
    sets = list({tuple(np.unique(np.where(pick.random(60) < pick.choice([0.02, 0.06, 0.2]), pick.integers(0, 10**6, 60), base))[: pick.integers(50, 61)]) for _ in range(80)})
    found = shingle_join.linked_sets([np.array(s, np.uint64) for s in sets], 90)
    root = list(range(len(sets)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(set(sets[i]) & set(sets[j])) >= 90 * len(set(sets[i]) | set(sets[j])):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    assert found == [find(i) for i in range(len(sets))]


def test_dropping_keeps_one_of_each_group_and_all_columns(spark):
    rows = [(5, "a b c d", 1, 2), (3, "a b c d", 3, 4), (9, None, 5, 6), (8, None, 7, 8), (7, "other words here", 9, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set int, component_id int")
    kept = shingle_join.drop_similar(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8, 9]
    assert shingle_join.similar_documents(docs.where(F.lit(False))).count() == 0


def test_dropping_tells_rows_with_null_and_repeated_keys_apart(spark):
    rows = [(None, "only here once"), (None, None), (None, ""), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (4, "another text altogether"), (None, "e f g h"), (None, "e f g h")]
    kept = shingle_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [*rows[:3], rows[4], rows[6], rows[7]]))


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_part_sets_with_a_common_passage_and_no_linked_ones(percent):
    pick = np.random.default_rng(percent)
    passage = pick.integers(0, 2**63, 150).astype(np.uint64)
    sets = [np.unique(np.concatenate([passage, pick.integers(0, 2**63, 250).astype(np.uint64)])) for _ in range(60)]
    copies = [np.unique(np.append(x[pick.integers(1, 20) :], pick.integers(0, 2**63, 2).astype(np.uint64))) for x in sets]
    words = shingle_join.Words(np.concatenate(sets + copies), np.append(0, np.cumsum([len(x) for x in sets + copies])))
    sketches = shingle_join.Parts(percent).sketches(words).to_pylist()
    found = shingle_join.possibly_linked(sketches, np.diff(words.first), percent)
    assert (found[:60] == found[60:]).all() and len(set(found)) == 60
