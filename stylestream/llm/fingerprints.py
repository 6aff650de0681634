"""Fingerprints that tell which paragraphs differ between two texts.

A text's paragraphs, long ones cut further at places that their words decide,
become a set of digests. Its fingerprint is an invertible Bloom lookup table:
each digest is added to three cells, which keep a count, a sum and a check sum.
Subtracting two tables cancels all that the texts share. Cells left with a single
digest give it away; taking it out of its other cells uncovers more, until the
whole difference is known. If cells are left over, a table twice as large is tried.
Stored fingerprints can be subtracted without the texts; there, cells left over
mean that larger ones are needed. paragraphs() gives the words behind a digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.llm.byte_bpe import packed
from stylestream.llm.words import Words, hash_stretches, mix, pieces, utf8_bytes, word_starts

#: Cells of a stored fingerprint, in three equal parts. It tells two versions apart by up to about 17 paragraphs on its own.
CELLS = 24
#: A paragraph is cut after one word in CUT, chosen by the word itself, so that an edit leaves the pieces around it alone, in short texts too.
CUT = 4
_NEW_LINE = 0x0A
#: A cell as it is stored, with half of its check sum.
_CELL = np.dtype([("count", "<i4"), ("sum", "<u8"), ("check", "<u4")])


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, digest, begin, end) of all paragraph pieces; begin and end are places in data."""
    starts = word_starts(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = hash_stretches(data, starts, np.append(starts[1:], len(data)))
    text = np.searchsorted(offsets, starts, side="right") - 1
    line = np.cumsum(data == _NEW_LINE)[starts]
    new = np.append(True, (np.diff(text) > 0) | (np.diff(line) > 0) | (hashes[:-1] % np.uint64(CUT) == 0))
    begins = starts[new]
    texts = text[new]
    ends = np.minimum(np.append(begins[1:], len(data)), offsets[texts + 1])
    return texts, hash_stretches(data, begins, ends), begins, ends


def _by_text(texts: np.ndarray, digests: np.ndarray, n: int) -> Words:
    """The distinct digests of n texts, sorted."""
    order = np.lexsort((digests, texts))
    digests, texts = digests[order], texts[order]
    once = np.append(True, (np.diff(texts) > 0) | (digests[1:] != digests[:-1]))[: len(texts)]
    return Words(digests[once], np.searchsorted(texts[once], np.arange(n + 1)))


def paragraph_digests(column: pa.Array) -> Words:
    """Each text's distinct paragraph pieces as sorted digests of their bytes."""
    texts, digests, _, _ = _cut(*utf8_bytes(column))
    return _by_text(texts, digests, len(column))


def paragraphs(text: str | None) -> dict[int, str]:
    """A text's paragraph pieces by their digests, to look up those that differ."""
    data, offsets = utf8_bytes(pa.array([text], pa.string()))
    _, digests, begins, ends = _cut(data, offsets)
    return {digest: data[a:b].tobytes().decode() for digest, a, b in zip(digests.view(np.int64).tolist(), begins, ends)}


class Tables:
    """One lookup table of the same size for each of n texts; check_bits: how many low bits of the check sums are known."""

    def __init__(self, n: int, cells: int, check_bits: int = 64):
        self.cells, self.known = cells, np.uint64((1 << check_bits) - 1)
        self.count, self.sum, self.check = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)

    def add(self, text: np.ndarray, digests: np.ndarray, times: np.ndarray) -> None:
        """Add each digest to its text's table, or take it out if times is -1."""
        third, signed = self.cells // 3, times.astype(np.uint64)
        for k in range(3):
            at = text * self.cells + k * third + (mix(digests + np.uint64(self.cells + k)) % np.uint64(third)).astype(np.int64)
            np.add.at(self.count, at, times)
            np.add.at(self.sum, at, digests * signed)
            np.add.at(self.check, at, mix(digests) * signed)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, digest, times, whether all of each text was found): what can be taken out; times is 1 if it was added, -1 if taken out before."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            times = self.count[at]
            digests = self.sum[at] * times.astype(np.uint64)
            pure = (mix(digests) * times.astype(np.uint64) ^ self.check[at]) & self.known == 0
            text, digests, times = at[pure] // self.cells, digests[pure], times[pure]
            if not len(text):
                break
            order = np.lexsort((digests, text))
            text, digests, times = text[order], digests[order], times[order]
            once = np.append(True, (np.diff(text) > 0) | (digests[1:] != digests[:-1]))
            text, digests, times = text[once], digests[once], times[once]
            self.add(text, digests, -times)
            found.append((text, digests, times))
        left = ((self.count != 0) | (self.sum != 0)).reshape(-1, self.cells).any(1)
        return *map(np.concatenate, zip(*found)), ~left


def _added(sets: Words, texts: np.ndarray, into: Tables, times: int) -> None:
    """Add the digests of some texts to the tables 0, 1, ..."""
    lengths = np.diff(sets.first)[texts]
    index = np.arange(lengths.sum()) + np.repeat(sets.first[texts] - (np.cumsum(lengths) - lengths), lengths)
    into.add(np.repeat(np.arange(len(texts)), lengths), sets.hashes[index], np.full(len(index), times))


def fingerprints(sets: Words, cells: int = CELLS) -> pa.Array:
    """Each text's table as bytes: per cell its count, sum and half of its check sum."""
    n = len(sets.first) - 1
    tables = Tables(n, cells)
    _added(sets, np.arange(n), tables, 1)
    stored = np.empty(n * cells, _CELL)
    stored["count"], stored["sum"], stored["check"] = tables.count, tables.sum, tables.check & np.uint64(0xFFFFFFFF)
    return packed(stored, np.arange(n + 1) * cells)


def _sides(text: np.ndarray, digests: np.ndarray, times: np.ndarray, n: int) -> tuple[Words, Words]:
    """Peeled digests of n texts: those added and those taken out."""
    return _by_text(text[times == 1], digests[times == 1], n), _by_text(text[times == -1], digests[times == -1], n)


def differences(a: Words, b: Words) -> tuple[Words, Words]:
    """Per pair of texts, the digests that only the first has and those that only the second has."""
    n = len(a.first) - 1
    texts, cells, found = np.arange(n), CELLS, [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    while len(texts):
        tables = Tables(len(texts), cells)
        _added(a, texts, tables, 1)
        _added(b, texts, tables, -1)
        text, digests, times, done = tables.peel()
        whole = done[text]
        found.append((texts[text[whole]], digests[whole], times[whole]))
        texts, cells = texts[~done], cells * 2
    return _sides(*map(np.concatenate, zip(*found)), n)


def stored_differences(a: pa.Array, b: pa.Array) -> tuple[Words, Words, np.ndarray]:
    """As differences, from stored fingerprints alone, and whether each pair's are all found.

    All fingerprints have the same number of cells; a null one is that of an empty text.
    """
    sizes = {x for column in (a, b) for x in pc.unique(pc.binary_length(column)).to_pylist() if x is not None}
    size = max(sizes, default=CELLS * _CELL.itemsize)
    if len(sizes) > 1 or size == 0 or size % (3 * _CELL.itemsize):
        raise ValueError("fingerprints must have the same number of cells")
    tables = Tables(len(a), size // _CELL.itemsize, 32)
    one, other = (np.frombuffer(b"".join(x or bytes(size) for x in column.to_pylist()), _CELL) for column in (a, b))
    tables.count = one["count"].astype(np.int64) - other["count"]
    tables.sum = one["sum"] - other["sum"]
    tables.check = one["check"].astype(np.uint64) - other["check"].astype(np.uint64)
    text, digests, times, done = tables.peel()
    return *_sides(text, digests, times, len(a)), done


def _shared(a: Words, only_a: Words, only_b: Words) -> np.ndarray:
    own, lost, new = (np.diff(x.first) for x in (a, only_a, only_b))
    return np.where(own + new > 0, (own - lost) / np.maximum(own + new, 1), 1.0)


def likeness(a: Words, b: Words) -> np.ndarray:
    """Per pair of texts, the share of their paragraph pieces that both have, from what differs; 1 if neither has any."""
    return _shared(a, *differences(a, b))


def _lists(digests: Words) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(digests.first, pa.int32()), pa.array(digests.hashes.view(np.int64)))


#: What compare_versions adds for each other text.
_COMPARED = {"print": "binary", "likeness": "double", "lost": "array<bigint>", "new": "array<bigint>"}


def compare_versions(versions: DataFrame, text: str, others: list[str], cells: int = CELLS) -> DataFrame:
    """Add text_print and, for each other text column x, x_print, x_likeness to the text, x_lost and x_new.

    x_lost and x_new are the digests of the paragraph pieces that only the text
    or only x has. Text columns are replaced by these. A null text is an empty
    one, and the fingerprints of equal texts are equal. Existing columns of these
    names are replaced. cells: size of the fingerprints, a multiple of three.
    """
    kinds = {f"{text}_print": "binary"} | {f"{x}_{what}": kind for x in others for what, kind in _COMPARED.items()}
    rest = [c for c in versions.columns if c not in {text, *others, *kinds}]
    versions = versions.select(*rest, text, *others)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in versions.select(rest).schema), *(f"`{c}` {kind}" for c, kind in kinds.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text, 2 << 20):
                own = paragraph_digests(piece[text])
                columns = [fingerprints(own, cells)]
                for other in others:
                    sets = paragraph_digests(piece[other])
                    lost, new = differences(own, sets)
                    columns += [fingerprints(sets, cells), pa.array(_shared(own, lost, new)), _lists(lost), _lists(new)]
                yield pa.RecordBatch.from_arrays([*(piece[c] for c in rest), *columns], [*rest, *kinds])

    return versions.mapInArrow(run, schema)


def compare_fingerprints(stored: DataFrame, a: str, b: str) -> DataFrame:
    """Add lost and new, the digests that only fingerprint a or only b holds, and complete, to rows with two fingerprints.

    Where complete is false, more differs than these fingerprints can tell: lost
    and new hold a part of it, and fingerprints with more cells are needed.
    """
    kept = stored.drop("lost", "new", "complete")
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string("lost array<bigint>, new array<bigint>, complete boolean")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lost, new, complete = stored_differences(batch[a], batch[b])
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(lost), _lists(new), pa.array(complete)], schema.names)

    return kept.mapInArrow(run, schema)


def fingerprint_edits(versions: DataFrame) -> DataFrame:
    """Fingerprints of documents and of their edited texts, and how alike they and the next documents' are.

    versions: doc_id, text, edited and next_text.
    """
    whole = versions.withColumns({"n_chars": F.coalesce(F.char_length("text"), F.lit(0)).cast("long"), "edited_sha256": F.sha2(F.coalesce("edited", F.lit("")), 256)})
    found = compare_versions(whole, "text", ["edited", "next_text"])
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.base64("text_print").alias("fingerprint"),
        F.base64("edited_print").alias("edited_fingerprint"),
        F.col("edited_likeness").alias("near_edited"),
        F.col("next_text_likeness").alias("near_next"),
    )
