import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stylestream.llm import periodic_runs


def expected(words: list) -> list:
    """(start, length, period) of all runs, by trying every period at every place."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            stretch = words[i : j + q]
            if length >= max(6, 4 * q) and not any(all(stretch[k] == stretch[k + p] for k in range(length - p)) for p in range(1, q)):
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def shortened(words: list, runs: list) -> list:
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs)]


def found(words: list) -> list:
    return list(zip(*(c.tolist() for c in periodic_runs.find_runs(np.array(words, np.int64)))))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)), max_size=6))
def test_runs_equal_trying_every_period(parts):
    words = [w for part, times in parts for w in part * times]
    assert found(words) == expected(words)


@pytest.mark.parametrize("seed", range(5))
def test_long_periods(seed):
    pick = random.Random(seed)
    words = []
    for _ in range(4):
        part = [pick.randrange(pick.choice([2, 50])) for _ in range(pick.randint(1, 60))]
        words += (part * 7)[: pick.randint(3, 7) * len(part) + pick.randrange(len(part))] + [pick.randrange(3) for _ in range(5)]
    assert found(words) == expected(words)


def test_one_word_repeated_takes_little_work():
    words = [1] * 300_000 + [2] + [3, 1] * 50_000
    assert found(words) == [(0, 300_000, 1), (300_001, 100_000, 2)]


def test_sums_that_only_the_modulus_makes_zero_are_no_repeats(monkeypatch):
    monkeypatch.setattr(periodic_runs, "PRIME", np.uint64(257))
    monkeypatch.setattr(periodic_runs, "GENERATOR", 3)
    pick = random.Random(1)
    words = [pick.randrange(200) for _ in range(300)] + [5, 6, 7] * 9
    assert found(words) == expected(words)


def test_odd_rows_and_clashing_names(spark):
    loop = "to be or not " * 5
    texts = [None, "", " \n", loop, loop, "A a " * 4, "x\x1cy\xa0z " * 6, "so " * 5, "so " * 6 + "far", "w " * 40_000 + "end"]
    docs = spark.createDataFrame([(None if i == 3 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = sorted(periodic_runs.periodic_runs(docs).collect(), key=lambda r: r.row.runs)
    assert [r.row.text for r in rows] == texts
    for r in rows[:-1]:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")
        runs = expected(words)
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == " ".join(shortened(words, runs))
    assert [tuple(x) for x in rows[-1].runs] == [(0, 40_000, 1)] and rows[-1].collapsed == "w end"
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "no run")], "doc_id long, text string")
    first, second = sorted(periodic_runs.run_digests(docs).collect())
    assert first[:6] == (1, 2, 6, 8, 2, 4000)
    assert second[:6] == (2, 0, None, None, None, None)
