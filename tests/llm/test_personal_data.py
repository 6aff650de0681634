import hashlib
import re

from pyspark.sql import functions as F

from stylestream.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented values: none belongs to a person.
CARD = "4539 1488 0343 6467"
ODD = [
    None,
    "",
    "a@b.c_d@e.f x@y.zz.",
    "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.4 1.2.3",
    f"\U0001f600 {CARD} 4539148803436468 4539-1488-0343-6467-",
    "+1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8 9.",
    "\xe9@b.cc " + "x" * 50_000 + "@ " + "7" * 50_000,
    "me@x.org " * 300,
]


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str | None) -> list[str]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": lambda m: True,
                "ip": lambda m: all(int(x) <= 255 for x in m[0].split(".")),
                "card": lambda m, d=digits: 13 <= len(d) <= 19 and luhn(d),
                "phone": lambda m, d=digits: 9 <= len(d) <= 15,
            }[kind](m):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_formats_equal_plain_search(spark, sf001, odd_dir):
    made_up = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for docs in (made_up, spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{odd_dir}/documents.parquet")):
        rows = {r.doc_id: r for r in personal_data.span_digests(docs.select("doc_id", "text")).collect()}
        texts = docs.select("doc_id", "text").collect()
        assert len(rows) == len(texts)
        for doc_id, text in texts:
            spans = expected(text)
            assert rows[doc_id].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (doc_id, spans, rows[doc_id])
            assert set(spans) <= set(rows[doc_id].spans.split(",")) | {""}
            assert rows[doc_id].n_card == sum(s.startswith("card") for s in spans)


def test_patterns_learned_from_seeds_find_other_values(spark):
    told = [(i, f"Please call me at +1 (555) 010-99{i:02d} soon") for i in range(10, 18)]
    rows = [*told, (50, "or call me at 555 010-1234 today"), (51, "the order of 555 010-1234 today"), (52, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.span_digests(docs).collect()}
    assert found[50] == "phone:14:26" and found[51] == "" and found[52] == ""


def test_contact_lists_give_patterns_too(spark):
    # Invented numbers.
    told = [(i, f"Tel: +49 30 12345{i} Fax: +49 30 76543{i}, +49 30 55555{i}") for i in range(10, 18)]
    rows = [*told, (50, "Tel: 030 1234567 Fax: 030 7654321, 030 5555555"), (51, "Sum: 030 1234567 Net: 030 7654321; 030 5555555")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.mask(docs).collect()}
    assert found[50] == "Tel: <PHONE> Fax: <PHONE>, <PHONE>" and found[51] == rows[-1][1]


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "mail a@b.cc and +1 555 010 9999!", 1, 2), (1, "mail a@b.cc and +1 555 010 9999!", 1, 2), (2, None, 3, 4), (3, "clean \xe9", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int, row int")
    out = personal_data.mask(docs)
    assert out.columns == docs.columns
    assert sorted(r.text or "" for r in out.collect()) == ["", "clean \xe9", *["mail <EMAIL> and <PHONE>!"] * 2]
    assert personal_data.mask(docs.where(F.lit(False))).count() == 0
