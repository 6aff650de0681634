import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stylestream.llm import fill_in_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(key, text: str | None) -> tuple:
    """(units, form, prefix_chars, middle_chars, output), cut in plain Python."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = TOKEN.findall(text)
    n = len(units)
    if not text or any(m in text for m in fill_in_middle.MARKS) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_stored_documents_and_odd_texts(spark, sf0001, odd_dir):
    odd = [None, "", " ", "\n\n a\tb \x0b", "a<P>b", "<S", "<P <", "$1 \\2 <", "\U0001f600 \xa0 x\x1cy", "x" * 500_000 + "  y ", "w \t" * 200_000, " " * 300_000 + "z"]
    made_up = spark.createDataFrame([(None if i == 4000 else i, odd[i % len(odd)]) for i in range(240)], "doc_id long, text string")
    for docs in (made_up, spark.read.parquet(f"{sf0001}/documents.parquet"), spark.read.parquet(f"{odd_dir}/documents.parquet")):
        rows = fill_in_middle.rearrange(docs, carry=["doc_id", "text"])
        rows = rows.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
        for r in rows:
            assert tuple(r)[1:6] == expected(r.row.doc_id, r.row.text)
            assert r.restored == (r.row.text or "")
        assert set(Counter(r.form for r in rows)) == {"plain", "psm", "spm"}


def test_clashing_names_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c", 1, "x"), (None, "a b c", 1, "x")], "doc_id long, text string, units int, output string")
    first, second = fill_in_middle.rearrange(docs).collect()
    assert first == second and first.row.units == 1 and tuple(first)[1:] == expected(None, "a b c")
    assert fill_in_middle.rearranged_digests(docs.limit(0)).count() == 0


def test_other_marks_and_shares(spark):
    marks = ("[pre$1]", "\\Esuf", "(mid)")
    docs = spark.range(50).selectExpr("id as doc_id", "concat('some words <P> to cut ', id) as text")
    made = fill_in_middle.rearrange(docs, percent=100, suffix_first_percent=0, marks=marks)
    rows = made.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"), marks)).collect()
    assert all(r.form == "psm" and r.restored == r.row.text and r.output.startswith(marks[0]) for r in rows)
    for wrong in (("<P>", "<P>", "<M>"), ("", "a", "b"), ("ab", "bc", "x"), ("aba", "x", "y"), ("abc", "b", "x")):
        with pytest.raises(ValueError):
            fill_in_middle.rearrange(docs, marks=wrong)
