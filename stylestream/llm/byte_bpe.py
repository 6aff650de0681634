"""Byte-level BPE token ids of whole texts, and the texts back from their ids.

The vocabulary comes from a ``tokenizers`` JSON file with a byte-level
pre-tokenizer. A text falls apart into stretches that the split pattern never
joins (a run of non-space bytes with the one space before it, or white space),
so each distinct stretch of an Arrow batch is encoded once by the library and
its ids are repeated wherever it stands. Texts with white space outside ASCII,
where stretches can depend on each other, go to the library whole.

Ids are kept packed, four little-endian bytes each: the form in which training
shards store them, and a quarter of a Spark array's size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.llm.words import pieces, utf8_bytes

#: Unicode white space outside ASCII.
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Text encoded at a time; distinct stretches are shared within it.
ENCODE_BYTES = 8 << 20
DECODE_BYTES = 8 << 20
#: Values that gather takes at a time.
GATHERED = 1 << 19
#: Bytes in which stretches are looked for at a time, more where one text is longer.
SCANNED = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def byte_characters() -> dict[str, int]:
    """The characters by which a byte-level vocabulary writes each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}


def token_bytes(vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row by id, and where each id's bytes begin."""
    known = byte_characters()
    by_id = {i: bytes(known[c] for c in token) if all(c in known for c in token) else token.encode() for token, i in vocabulary.items()}
    parts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.append(0, np.cumsum([len(p) for p in parts]))


def gather(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[b : b + n] for each b and n, one after the other."""
    ends = np.cumsum(lengths)
    found = np.empty(ends[-1] if len(ends) else 0, values.dtype)
    low = done = 0
    while low < len(ends):
        # In slices, since the places to read take many times the space of the values.
        high = max(low + 1, int(np.searchsorted(ends, done + GATHERED, side="right")))
        some = slice(low, high)
        found[done : ends[high - 1]] = values[np.arange(done, ends[high - 1]) + np.repeat(begins[some] - (ends[some] - lengths[some]), lengths[some])]
        low, done = high, int(ends[high - 1])
    return found


def stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where in the bytes a new independent stretch begins.

    Before each non-space run, one step earlier if a single blank precedes it;
    at the first white space after a run; and between a white-space run and its
    last byte, which the pattern keeps apart when a run follows.
    """
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    before = np.append(True, space[:-1]) | first
    run = np.flatnonzero(~space & before)
    inner = run[~first[run]]
    begins = first.copy()
    begins[run[data[np.maximum(run - 1, 0)] != 0x20]] = True
    begins[inner - 1] = True
    begins[np.flatnonzero(space & ~before)] = True
    return np.flatnonzero(begins)


def sliced_stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The same as ``stretches``, a few whole texts at a time, since its marks take many times the space of the bytes."""
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(data), SCANNED)), len(offsets) - 1))
    texts = [offsets[a : b + 1] for a, b in zip(cuts, cuts[1:]) if offsets[a] < offsets[b]]
    return np.concatenate([np.zeros(0, np.int64), *[stretches(data[some[0] : some[-1]], some - some[0]) + some[0] for some in texts]])


def gives_back(values: np.ndarray, table: np.ndarray, begins: np.ndarray, data: np.ndarray) -> bool:
    """Whether the bytes of the tokens ``values``, one after the other, are exactly ``data``."""
    lengths, done = np.diff(begins), 0
    for low in range(0, len(values), GATHERED):
        some = values[low : low + GATHERED]
        found = gather(table, begins[some], lengths[some])
        if not np.array_equal(found, data[done : done + len(found)]):
            return False
        done += len(found)
    return done == len(data)


class Encoder:
    """Ids of a column of texts, by the vocabulary in a file that executors hold."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def distinct(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids in a row, and how many each has."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for low in range(0, len(texts), 4096):
            some = [x.ids for x in self.tokenizer.encode_batch_fast(texts[low : low + 4096], add_special_tokens=False)]
            counts += map(len, some)
            ids.append(np.fromiter((i for x in some for i in x), np.uint32))
        return np.concatenate(ids), np.array(counts, np.int64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the n + 1 places where each text's begin."""
        data, offsets = utf8_bytes(column)
        wide = pc.fill_null(pc.match_substring_regex(column, WIDE_SPACE), False).to_numpy(zero_copy_only=False)
        begins = sliced_stretches(data, offsets)
        if wide.any():
            text = np.searchsorted(offsets, begins, side="right") - 1
            begins = begins[~wide[text] | np.isin(begins, offsets)]
        parts = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data))), pa.py_buffer(data))
        coded, text_begins = parts.dictionary_encode(), np.searchsorted(begins, offsets)
        del parts, begins
        ids, counts = self.distinct(coded.dictionary.to_pylist())
        which = coded.indices.to_numpy()
        ends = np.zeros(len(which) + 1, np.int64)
        np.cumsum(counts[which], out=ends[1:])
        first, starts = ends[text_begins], np.cumsum(counts) - counts
        del ends
        slices = [which[low : low + GATHERED] for low in range(0, len(which), GATHERED)]
        return np.concatenate([ids[:0], *[gather(ids, starts[some], counts[some]) for some in slices]]), first


def packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """A binary column: row i holds the bytes of values[first[i] : first[i + 1]]."""
    raw = np.ascontiguousarray(values)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64) * raw.itemsize), pa.py_buffer(raw)]).cast(pa.binary())


def _added(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def _with_binary(df: DataFrame, name: str) -> T.StructType:
    if name in df.columns:
        raise ValueError(f"there is a column {name} already")
    return T.StructType([*df.schema.fields, T.StructField(name, T.BinaryType())])


def _on_executors(df: DataFrame, vocabulary: str) -> str:
    """Send the vocabulary file to all executors; its name there."""
    df.sparkSession.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def _stored_bytes(file_name: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens of a vocabulary file in a row, and where each begins."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        held = json.load(file)
    return token_bytes(held["model"]["vocab"] | {x["content"]: x["id"] for x in held.get("added_tokens", [])})


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", starts: str | None = None, checked: bool = False) -> DataFrame:
    """Add a binary column with each whole text's token ids, packed.

    vocabulary: path of the ``tokenizers`` JSON file. starts: name of a second
    column with the index of the character in which each token begins, packed
    likewise. checked: decode the ids at once and fail unless they give the text
    back. Texts that look like a special token are ordinary text. Null and empty
    texts have no ids. Rows, other columns and repeats stay as they are; an
    existing column named like a new one is an error.
    """
    schema, name = _with_binary(df, ids), _on_executors(df, vocabulary)
    if starts:
        schema = _with_binary(df, starts).add(schema[ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(SparkFiles.get(name))
        table, begins = _stored_bytes(name) if starts or checked else (None, None)
        for batch in batches:
            for part in pieces(batch, text, ENCODE_BYTES):
                values, first = encoder(part.column(text))
                if checked and not gives_back(values, table, begins, utf8_bytes(part.column(text))[0]):
                    raise ValueError("the token ids of some text don't give it back")
                if starts:
                    places = [character_starts(values[a:b], table, begins) for a, b in zip(first, first[1:])]
                    part = _added(part, starts, packed(np.concatenate(places).astype("<u4"), first))
                yield _added(part, ids, packed(values, first))

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add a binary column with the UTF-8 bytes that packed token ids stand for.

    Bytes, since a slice of ids may begin or end inside a character; cast the
    column to a string where it holds whole texts. Null ids give no bytes.
    """
    schema, name = _with_binary(df, decoded), _on_executors(df, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, begins = _stored_bytes(name)
        for batch in batches:
            for part in pieces(batch, ids, DECODE_BYTES):
                data, offsets = utf8_bytes(part.column(ids))
                values = np.frombuffer(data.tobytes(), "<u4")
                lengths = np.diff(begins)[values]
                first = np.append(0, np.cumsum(lengths))[offsets // 4]
                yield _added(part, decoded, packed(gather(table, begins[values], lengths), first))

    return df.mapInArrow(run, schema)


def character_starts(ids: np.ndarray, table: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each token of a text, the index of the character in which it begins.

    A character that is split over several tokens gives all of them its index.
    """
    lengths = np.diff(begins)[ids]
    leads = np.cumsum((gather(table, begins[ids], lengths) & 0xC0) != 0x80)
    return leads[np.cumsum(lengths) - lengths] - 1


def token_digests(df: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """doc_id, token count and SHA-256 of each text's packed ids and of the bytes decoded from them."""
    coded = decode(encode(df.select("doc_id", text), vocabulary, text).drop(text), vocabulary)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
