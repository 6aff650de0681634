r"""Rearrange texts so that a model learns to fill in the middle from what surrounds it.

A text is a row of units: a word with the white space before it, or white space
at the end. Two hashed places cut it into prefix, middle and suffix. One match
of a pattern made for the row finds all three: \A(unit{a}+)(unit{b-a}+)(.*+)\z,
whose possessive parts never go back, so the match takes one pass over the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
#: Marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")


def _check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must stay recognisable whatever text stands next to them."""
    if len(set(marks)) < 3 or not all(marks):
        raise ValueError("the three marks must differ and not be empty")
    for a in marks:
        for b in marks:
            if any(a[-k:] == b[:k] for k in range(1, min(len(a), len(b)) + (a != b))) or (a != b and a in b):
                raise ValueError(f"mark {a!r} overlaps with {b!r}")


def _draw(key: Column, seed: int, number: int) -> Column:
    """The row's number-th chance, from 0 to 2 ** 32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def rearrange(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 42,
    percent: int = 50,
    suffix_first_percent: int = 80,
    marks: tuple[str, str, str] = MARKS,
    carry: list[str] | None = None,
) -> DataFrame:
    """Per row: row (its carry columns, by default all), units, form, prefix_chars, middle_chars and output.

    form is plain for texts left as they are: about 100 - percent of 100, empty
    or null texts (output empty) and texts that contain a mark. Of the others,
    suffix_first_percent of 100 are spm (suffix, prefix, middle), the rest psm.
    Cuts and forms depend on seed and key alone; a null key counts as empty.
    """
    _check_marks(marks)
    before_prefix, before_suffix, before_middle = map(F.lit, marks)
    content = F.coalesce(F.col(text), F.lit(""))
    drawn = docs.select(
        F.struct(*(carry or ["*"])).alias("row"),
        content.alias("text"),
        F.regexp_count(content, F.lit(UNIT)).cast("long").alias("units"),
        *[_draw(F.col(key), seed, i).alias(f"h{i + 1}") for i in range(4)],
    )
    marked = F.col("text").rlike("|".join(map(re.escape, marks)))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    cuts = [F.col(h) % (F.col("units") + 1) for h in ("h1", "h2")]
    formed = drawn.select(
        "row",
        "text",
        "units",
        F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm").alias("form"),
        F.least(*cuts).alias("a"),
        F.greatest(*cuts).alias("b"),
    )
    pattern = F.concat(F.lit(rf"\A({UNIT}{{"), F.col("a"), F.lit(rf"}}+)({UNIT}{{"), F.col("b") - F.col("a"), F.lit(r"}+)((?s:.*+))\z"))
    # The text holds no mark, so one put between the three groups keeps them apart.
    divider = marks[0].replace("\\", "\\\\").replace("$", "\\$")
    matched = F.regexp_replace("text", pattern, F.lit(f"$1{divider}$2{divider}$3"))
    parts = F.when(F.col("form") != "plain", F.split(matched, re.escape(marks[0])))
    prefix, middle, suffix = (F.get("parts", F.lit(i)) for i in range(3))
    return formed.withColumn("parts", parts).select(
        "row",
        "units",
        "form",
        F.char_length(prefix).cast("long").alias("prefix_chars"),
        F.char_length(middle).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
        .otherwise(F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle))
        .alias("output"),
    )


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which an output was made."""
    parts = F.split(output, "|".join(map(re.escape, marks)))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """Form, lengths and digests of every document's output and of the text restored from it."""
    made = rearrange(docs, carry=["doc_id"])
    return made.select(
        "row.doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
