import re

import numpy as np
import pyarrow as pa

from stylestream.llm import words

TEXTS = ["", "a b a", None, " A\tb\x0bc\xa0d\x1ce ", "\xe9 \xc9", "b a b", "x" * 3_000_000 + " " * 3_000_000 + "y", "a b", "a"]


def test_words_and_runs_are_told_apart_like_plain_ones():
    found = words.hashed_words(pa.array(TEXTS))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in TEXTS]
    assert np.diff(found.first).tolist() == [len(x) for x in plain]
    for n in (1, 2, 3):
        runs = words.ngrams(found, n)
        expected = [tuple(x[i : i + n]) for x in plain for i in range(len(x) - n + 1)]
        assert len(runs.hashes) == len(expected) == len(set(zip(expected, runs.hashes.tolist()))) + len(expected) - len(set(expected))
        assert len(set(runs.hashes.tolist())) == len(set(expected))


def test_slices_of_a_column_and_pieces():
    column = pa.array(TEXTS)
    whole, part = words.hashed_words(column), words.hashed_words(column.slice(3, 2))
    assert part.hashes.tolist() == whole.hashes[whole.first[3] : whole.first[5]].tolist()
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    parts = list(words.pieces(batch, "text", 10))
    assert sum(map(len, parts)) == len(TEXTS) and pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert list(words.pieces(batch.slice(0, 0), "text")) == []
