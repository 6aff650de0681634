"""Language of whole texts and of the spans inside mixed-language texts.

Each word (a run of letters) is scored for every learned language by its hashed
character trigrams; languages that don't write in the word's script are ruled
out. A Viterbi pass over the word scores, with a penalty for each change of
language, labels the words, so a quotation keeps its own label while a stray
foreign-looking word doesn't. The text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stylestream.llm.words import pieces, utf8_bytes

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Log-probability that a change of language must gain to pay off.
SWITCH_PENALTY = 12.0
#: Log-probability of a word in a language that isn't written in its script.
WRONG_SCRIPT = -40.0
#: First and last code point of the blocks that hold each script's letters; letters elsewhere are "other".
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
_PREDICTED = "lang_pred string, score double, lang_spans array<struct<begin:int,end:int,lang:string>>"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the script's number plus one (0: no letter), and the lower-case letter."""
    script = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000) * np.uint8(len(SCRIPTS) + 1)
    for k, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first : last + 1][script[first : last + 1] > 0] = k + 1
    lower = np.arange(0x110000, dtype=np.uint32)
    lower[:0x10000] = [ord(x) if len(x := chr(c).lower()) == 1 else c for c in range(0x10000)]
    return script, lower


@dataclass
class LetterRuns:
    """Words of a column: trigram bucket per letter, and per word its first letter, script, text and place in the text."""

    buckets: np.ndarray
    starts: np.ndarray
    script: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    length: np.ndarray


def letter_runs(column: pa.Array) -> LetterRuns:
    data, offsets = utf8_bytes(column)
    script_of, lower = _letters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    firsts = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    script = script_of[points]
    at = np.flatnonzero(script)
    text = np.searchsorted(firsts, at, side="right") - 1
    new = np.append(True, (np.diff(at) > 1) | (np.diff(text) > 0))[: len(at)]
    starts = np.flatnonzero(new)
    letters = lower[points[at]]
    before = np.append(np.uint32(0), letters[:-1])[: len(at)]
    before[starts] = 0
    second = np.append(np.uint32(0), before[:-1])[: len(at)]
    second[starts] = 0
    code = (letters + before * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    length = np.diff(np.append(starts, len(at)))
    return LetterRuns((code ^ (code >> np.uint32(15))) & np.uint32(BUCKETS - 1), starts, script[at[starts]].astype(np.int64) - 1, text[starts], (at - firsts[text])[starts], length)


@dataclass
class LanguageModel:
    """Learned languages, their log-probability of each trigram bucket, and their scripts."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, runs: LetterRuns) -> np.ndarray:
        """Log-probability of each word (rows) in each language."""
        if not len(runs.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.trigrams[runs.buckets], runs.starts, axis=0) + self.scripts[runs.script]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", rows_per_language: int = 5000) -> LanguageModel:
    """Learn from about rows_per_language whole texts of each language, chosen by a hash of the key.

    Rows without text or language teach nothing. The model's size depends only
    on the number of languages.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), np.float32))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, rows_per_language / sizes[name]))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    scripts = len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + scripts), np.int64)
        for batch in batches:
            for part in pieces(batch, "text"):
                runs = letter_runs(part.column("text"))
                of = np.searchsorted(languages, part.column("lang").to_numpy(zero_copy_only=False).astype(str))[runs.text]
                np.add.at(total, (of, BUCKETS + runs.script), runs.length)
                total[:, :BUCKETS] += np.bincount(np.repeat(of, runs.length) * BUCKETS + runs.buckets, minlength=len(languages) * BUCKETS).reshape(-1, BUCKETS)
        language, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(total[language, bucket])], ["language", "bucket", "n"])

    counts = np.zeros((len(languages), BUCKETS + scripts))
    found = chosen.mapInArrow(count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["language"].to_numpy(), found["bucket"].to_numpy()] = found["n"].to_numpy()
    trigrams, written = counts[:, :BUCKETS] + 0.1, counts[:, BUCKETS:]
    used = written >= 0.01 * np.maximum(written.sum(1, keepdims=True), 1)
    used[:, ~used.any(0)] = True
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(1, keepdims=True)).T.astype(np.float32), np.where(used, 0, WRONG_SCRIPT).T.astype(np.float32))


def label_words(scores: np.ndarray, text: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best sequence of languages for the words of each text.

    scores: words by languages; text: each word's text, ascending. All texts
    advance together, one word a step, longest first.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    begins = np.flatnonzero(np.append(True, np.diff(text) > 0))
    lengths = np.diff(np.append(begins, len(text)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    stays = np.ones(scores.shape, bool)
    best = np.zeros(len(scores), np.int16)
    total = scores[begins].astype(np.float64)
    for step in range(1, lengths[0]):
        n = active[step]
        now, at = total[:n], begins[:n] + step
        leader = now.argmax(1)
        switched = (now[np.arange(n), leader] - penalty)[:, None]
        stays[at], best[at] = now >= switched, leader
        np.maximum(now, switched, out=now)
        now += scores[at]
    labels = np.zeros(len(scores), np.int64)
    current = total.argmax(1)
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        labels[at] = current[:n]
        current[:n] = np.where(stays[at, current[:n]], current[:n], best[at])
    return labels


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score and lang_spans to every row, replacing columns so named.

    score: the share of the letters that stand in the predicted language, times
    its posterior probability against the other languages. lang_spans: begin,
    end (exclusive, in characters) and language of each stretch of words. A
    null text, a text without letters and any text under a model that learned
    nothing are "und" with score 0 and no spans.
    """
    kept = docs.drop(*[f.name for f in T._parse_datatype_string(_PREDICTED)])
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(_PREDICTED)])
    names, languages = schema.names, pa.array([*model.languages, UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, text, 8 << 20):
                yield pa.RecordBatch.from_arrays([*batch.columns, *_predicted(batch.column(text), model, languages)], names)

    return kept.mapInArrow(run, schema)


def _predicted(column: pa.Array, model: LanguageModel, languages: pa.Array) -> list[pa.Array]:
    n, k = len(column), len(model.languages)
    parts, base = [], 0
    for piece in pieces(pa.RecordBatch.from_arrays([column], ["text"]), "text", 1 << 20):
        runs = letter_runs(piece.column(0))
        parts.append((model.word_scores(runs), runs.text + base, runs.begin, runs.length))
        base += len(piece)
    scores, text, begin, length = map(np.concatenate, zip(*parts)) if parts and k else (np.zeros((0, k)), *[np.zeros(0, np.int64)] * 3)
    labels = label_words(scores, text)
    letters = np.bincount(text * max(k, 1) + labels, length, n * max(k, 1)).reshape(n, -1)
    totals = np.stack([np.bincount(text, scores[:, j], n) for j in range(k)], 1) if k else np.zeros((n, 1))
    found = letters.argmax(1)
    posterior = 1 / np.exp(np.minimum(totals - totals[np.arange(n), found][:, None], 500)).sum(1)
    any_letter = letters.sum(1) > 0
    score = np.where(any_letter, letters.max(1) / np.maximum(letters.sum(1), 1) * posterior, 0.0)
    first = np.flatnonzero(np.append(True, (np.diff(text) > 0) | (np.diff(labels) != 0))[: len(text)])
    last = np.append(first[1:], len(text))[: len(first)] - 1
    spans = pa.StructArray.from_arrays([pa.array(begin[first], pa.int32()), pa.array((begin + length)[last], pa.int32()), languages.take(pa.array(labels[first]))], ["begin", "end", "lang"])
    offsets = pa.array(np.searchsorted(text[first], np.arange(n + 1)), pa.int32())
    return [languages.take(pa.array(np.where(any_letter, found, k))), pa.array(score), pa.ListArray.from_arrays(offsets, spans)]


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fixed quarter by the key's CRC-32."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Predicted language of every document by a model that saw only the documents not held out."""
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
