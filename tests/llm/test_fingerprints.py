import random

import numpy as np
import pyarrow as pa
import pytest

from stylestream.llm import fingerprints as prints


def sets_of(texts):
    found = prints.paragraph_digests(pa.array(texts, pa.string()))
    return found, [set(found.hashes[a:b].tolist()) for a, b in zip(found.first, found.first[1:])]


def made_up_texts(n: int) -> list[str | None]:
    pick, texts = random.Random(8), [None, "", " \n ", "one", "x" * 200_000, "a b " * 20_000]
    line = lambda: " ".join(f"w{pick.randint(0, 3000)}" for _ in range(pick.randint(1, 60)))
    return texts + ["\n".join(line() for _ in range(pick.randint(1, 40))) for _ in range(n)]


def test_likeness_is_the_share_of_common_pieces():
    texts = made_up_texts(80)
    pick = random.Random(9)
    edited = [None if t is None else t[: pick.randint(0, len(t))] + pick.choice(["", "new words"]) for t in texts]
    for others in (edited, texts, texts[1:] + texts[:1]):
        (a, plain_a), (b, plain_b) = sets_of(texts), sets_of(others)
        assert prints.likeness(a, b) == pytest.approx([len(x & y) / len(x | y) if x | y else 1.0 for x, y in zip(plain_a, plain_b)])


def test_an_edit_changes_few_pieces():
    text = made_up_texts(1)[-1]
    middle = len(text) // 2
    (a, _), (b, _) = sets_of([text]), sets_of([text[:middle] + " inserted " + text[middle:]])
    assert 0.8 < prints.likeness(a, b)[0] < 1


def test_half_edited_short_texts_are_alike():
    pick = random.Random(10)
    words = lambda: " ".join(f"w{pick.randint(0, 3000)}" for _ in range(10))
    starts = [words() for _ in range(300)]
    (a, _), (b, _) = (sets_of([f"{x} {words()}" for x in starts]) for _ in range(2))
    assert (prints.likeness(a, b) > 0).mean() > 0.9


def test_peeling_gives_back_what_was_added():
    digests = np.random.default_rng(1).integers(0, 2**63, 12, dtype=np.uint64)
    tables = prints.Tables(2, 48)
    tables.add(np.repeat([0, 1], 6), digests, np.where(np.arange(12) % 2, 1, -1))
    text, found, times, done = tables.peel()
    assert done.all() and np.bincount(text).tolist() == [6, 6] and times.sum() == 0
    assert dict(zip(found.tolist(), times.tolist())) == {x: 1 if i % 2 else -1 for i, x in enumerate(digests.tolist())}


def test_differing_paragraphs_are_told_from_texts_and_from_fingerprints(spark):
    lines = [f"line{i}" for i in range(200)]
    rows = [(1, "\n".join(lines), "\n".join([*lines[:90], "other", *lines[91:150], "more", *lines[150:]])), (2, "\n".join(lines), None), (3, None, "")]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string")
    compared = prints.compare_versions(versions, "text", ["edited"])
    for row in prints.compare_fingerprints(compared, "text_print", "edited_print").collect():
        old, new = (prints.paragraphs(x) for x in rows[row.doc_id - 1][1:])
        assert set(row.edited_lost) == old.keys() - new.keys() and set(row.edited_new) == new.keys() - old.keys()
        assert row.complete == (row.doc_id != 2) and set(row.lost) <= set(row.edited_lost)
        if row.complete:
            assert (row.lost, row.new) == (row.edited_lost, row.edited_new)
        if row.doc_id == 1:
            assert [old[x].strip() for x in row.lost] == ["line90"] and {new[x].strip() for x in row.new} == {"other", "more"}
    large = prints.compare_versions(versions, "text", ["edited"], cells=600)
    assert all(r.complete for r in prints.compare_fingerprints(large, "text_print", "edited_print").collect())


def test_columns_and_equal_texts(spark):
    rows = [(1, "a b\nc", "a b\nc", None, 5), (2, None, "", "z", 6), (2, None, "", "z", 6)]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string, text_print int")
    found = sorted(prints.fingerprint_edits(versions).collect())
    assert [r.n_chars for r in found] == [5, 0, 0] and [r.near_edited for r in found] == [1, 1, 1] and [r.near_next for r in found] == [0, 0, 0]
    assert all(r.fingerprint == r.edited_fingerprint for r in found) and found[0].fingerprint != found[1].fingerprint
    assert prints.fingerprint_edits(versions.limit(0)).count() == 0
