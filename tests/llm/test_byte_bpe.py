import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from stylestream.llm import byte_bpe
from stylestream.llm.jobs import vocabulary_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SIGNS = [" ", "  ", "\n", "\t", "\r", "\x00", "\x1c", "\x85", "\xa0", " ", "　", "a", "Bc", "\xe9", "3", ".", "'s", "'", "字", "\U0001f600", "<|endoftext|>"]


@pytest.fixture(scope="module")
def expected():
    with open(vocabulary_file().replace(".json", ".tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("expected", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def invented_texts(n: int) -> list[str | None]:
    pick = random.Random(5)
    return [None, "", "a" * 100_000, " " * 5_000, *("".join(pick.choices(SIGNS, k=pick.randint(0, 14))) for _ in range(n))]


def test_ids_equal_a_plain_encoder_on_odd_texts(expected):
    texts = invented_texts(5_000)
    ids, first = byte_bpe.Encoder(vocabulary_file())(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == expected(text or "")


def test_decoding_gives_the_text_back_and_digests_follow(spark, expected):
    texts = [*invented_texts(300), "same", "same"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids_sha256 string")
    rows = {r.doc_id: r for r in byte_bpe.token_digests(docs, vocabulary_file()).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = expected(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_character_split_over_tokens_keeps_one_index():
    ids, first = byte_bpe.Encoder(vocabulary_file())(pa.array(["a\U0001f9ffb"]))
    with open(vocabulary_file(), encoding="utf-8") as file:
        table = byte_bpe.token_bytes(__import__("json").load(file)["model"]["vocab"])
    starts = byte_bpe.character_starts(ids, *table)
    assert starts[0] == 0 and starts[-1] == 2 and len(starts) > 3 and set(starts[1:-1]) == {1}


def test_starts_on_request_and_checked_ids(spark):
    texts = [*invented_texts(200), "a\U0001f9ffb c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabulary_file(), starts="starts", checked=True), vocabulary_file()).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        ids, starts = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.starts, "<u4")
        text = r.text or ""
        assert len(ids) == len(starts) and bytes(r.decoded) == text.encode() and (np.diff(starts.astype(int)) >= 0).all()
        assert len(text) < 3 or starts[0] == 0 and starts[-1] < len(text)
    assert np.frombuffer(max(rows).starts, "<u4").tolist()[-2:] == [2, 3]


def test_an_empty_table_and_a_clashing_name(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.token_digests(empty, vocabulary_file()).count() == 0
    with pytest.raises(ValueError):
        byte_bpe.encode(spark.createDataFrame([(1, "a", 2)], "doc_id long, text string, ids int"), vocabulary_file())


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary_file("/some/folder") == os.path.join("/some/folder", "byte_bpe_50k.json")


def test_gathering_takes_little_more_memory_than_its_result():
    lengths = np.tile([0, 1, 7, 0, 300], 20_000)
    values, begins = np.arange(1000, dtype=np.uint16).astype(np.uint8), np.arange(len(lengths)) % 700
    tracemalloc.start()
    found = byte_bpe.gather(values, begins, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tobytes() == b"".join(values[b : b + n].tobytes() for b, n in zip(begins, lengths))
    assert peak < 5 * len(found)
    assert len(byte_bpe.gather(values, begins[:0], lengths[:0])) == 0


def test_encoding_takes_little_more_memory_than_its_text_and_ids():
    text = "some words stand here again and again, " * 25
    column = pa.array([text] * 8_000)
    encoder = byte_bpe.Encoder(vocabulary_file())
    tracemalloc.start()
    ids, first = encoder(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(first) == 8_001 and (np.diff(first) == first[1]).all() and len(ids) == first[-1]
    assert peak < 8 * len(text) * 8_000


def test_tokens_that_miss_or_change_a_byte_do_not_give_the_text_back():
    table, begins = np.frombuffer(b"abcd", np.uint8), np.array([0, 1, 2, 4])
    values = np.tile([0, 1, 2], byte_bpe.GATHERED // 2)
    data = np.tile(table, byte_bpe.GATHERED // 2)
    assert byte_bpe.gives_back(values, table, begins, data) and byte_bpe.gives_back(values[:0], table, begins, data[:0])
    assert not byte_bpe.gives_back(values[:-1], table, begins, data) and not byte_bpe.gives_back(values, table, begins, data[:-1])
    assert not byte_bpe.gives_back(np.append(values[:-1], 1), table, begins, data)
