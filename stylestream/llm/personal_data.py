"""Personal data in whole texts: known formats, and what stands where they stand.

Emails, IP addresses, payment cards and phone numbers in their usual formats are
the seeds. The two words before a seed are a pattern ("call me at"); the start of
the text and each value before it count as a word ("<value> fax:"). Patterns
and values form a graph that is scored in turns: a pattern is as good as the
values found after it, a value as good as the patterns before it. Patterns that
end up trusted mark other identifier-like values behind them, such as a phone
number without a country code. A seed is never dropped.

Everything is DataFrame expressions; a text is read once, and only its spans and
their neighbouring words go on to the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylestream.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
# Each format in the form that reads a text once: a run of characters is tried from its start, or from the end of the last match, and never given back.
_NAME, _DIGIT = "[A-Za-z0-9._%+-]", "[0-9]"
PATTERNS = {
    "email": rf"(?:(?<!{_NAME})|\G){_NAME}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": rf"(?:(?<!{_DIGIT})|\G){_DIGIT}++(?:\.{_DIGIT}++){{3}}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a trusted pattern may mark: five digits or more with separators, or anything around an at sign.
LIKE_AN_IDENTIFIER = r"(?<![0-9A-Za-z@.+-])(?:[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){4,24}+|[^\x20\x09-\x0D@]{1,64}+@[^\x20\x09-\x0D@]{1,64})(?![0-9A-Za-z@])"
#: The last two words, or the only one.
BEFORE = r"((?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++)[\x20\x09-\x0D]*$"
#: Characters before a match in which its two words are looked for, and what stands for the text's start and for values there.
CONTEXT, START, VALUE = 200, "<start> ", "<value>"
_SPAN = "array<struct<kind:string,begin:int,end:int,value:string,before:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check of payment card numbers."""
    worth = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def _n_digits(span: Column) -> Column:
    return F.length(_digits(span.value))


#: What a match must fulfil besides its form.
VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: F.forall(F.split(span.value, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda span: F.when(_n_digits(span).between(13, 19), _luhn(_digits(span.value))).otherwise(False),
    "phone": lambda span: _n_digits(span).between(9, 15),
}


def spans(text: Column, pattern: str, kind: str | None) -> Column:
    """All matches with their places in characters and the text before them, as far as it is looked at."""
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(CONTEXT)).alias("near")),
    )
    before = lambda done, x: F.right(F.concat(done.before, x.near), F.lit(CONTEXT))
    span = lambda done, x: F.struct(F.lit(kind).cast("string"), done.at + x.gap, done.at + x.gap + F.length(x.value), x.value, before(done, x))
    return F.aggregate(
        F.filter(parts, lambda x: x.value.isNotNull()),
        F.struct(F.array().cast(_SPAN).alias("found"), F.lit(0).alias("at"), F.lit(START).alias("before")),
        lambda done, x: F.struct(
            F.concat(done.found, F.array(span(done, x)).cast(_SPAN)).alias("found"),
            (done.at + x.gap + F.length(x.value)).alias("at"),
            F.right(F.concat(before(done, x), x.value), F.lit(CONTEXT)).alias("before"),
        ),
        lambda done: done.found,
    )


def _with_words(found: Column) -> Column:
    """Spans with the two words before them instead of all the text before."""
    words = lambda before: F.lower(F.regexp_extract(F.regexp_replace(before, f"{LIKE_AN_IDENTIFIER}|{PATTERNS['ip']}", VALUE), BEFORE, 1))
    return F.transform(found, lambda s: s.withField("before", words(s.before)))


def seeds(text: Column) -> Column:
    """Valid matches of the four formats, by kind and place."""
    none = F.array().cast(_SPAN)
    likely = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    found = [F.when(likely.get(k, text.rlike("[0-9]")), _with_words(F.filter(spans(text, PATTERNS[k], k), VALID[k]))).otherwise(none) for k in KINDS]
    return F.concat(*found)


def _others(text: Column, known: Column) -> Column:
    """Identifier-like values that overlap no seed."""
    free = lambda o: ~F.exists(known, lambda s: (s.begin < o.end) & (o.begin < s.end))
    return F.when(text.rlike("[0-9@]"), _with_words(F.filter(spans(text, LIKE_AN_IDENTIFIER, None), free))).otherwise(F.array().cast(_SPAN))


def trusted_patterns(marked: DataFrame, rounds: int = 3, support: float = 3.0, confidence: float = 0.75) -> DataFrame:
    """(before, kind): the word pairs that announce a kind of personal data.

    marked: rows with arrays known and others. A pattern needs at least support
    different values that count, and their share of all its values at least
    confidence. Copies of a text count once.
    """
    same = F.when(F.contains("value", F.lit("@")), F.lower("value")).otherwise(_digits(F.col("value")))
    all_spans = marked.select(F.explode(F.concat("known", "others")).alias("s")).select("s.*").where("before != ''")
    edges = all_spans.groupBy("before", same.alias("value")).agg(F.max("kind").alias("kind"))
    often = edges.groupBy("before").agg(F.count("*").alias("n")).where(F.col("n") >= support)
    edges = edges.join(often, "before").checkpoint()
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    scores = known
    for _ in range(rounds):
        seen = edges.drop("kind").join(scores, "value").groupBy("before", "kind")
        rated = seen.agg(F.sum("score").alias("good"), (F.sum("score") / F.first("n")).alias("confidence"))
        patterns = rated.where(F.col("good") >= support).checkpoint()
        doubt = F.exp(F.sum(F.log(F.lit(1.0) - F.least("confidence", F.lit(0.99)))))
        guessed = edges.drop("kind").join(patterns, "before").groupBy("value", "kind").agg((1 - doubt).alias("score"))
        scores = known.unionByName(guessed.join(known.select("value"), "value", "left_anti"))
    best = F.max_by("kind", F.struct("confidence", "kind")).alias("kind")
    return patterns.where(F.col("confidence") >= confidence).groupBy("before").agg(best)


def find(docs: DataFrame, text: str = "text", carry: list[str] | None = None, **options) -> DataFrame:
    """Per row: row (its carry columns, by default all), known and found.

    known and found are arrays of kind, begin, end (exclusive, in characters),
    value and the words before; found is known plus what trusted patterns mark,
    by kind and place. A null text has neither.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = (
        docs.select(F.struct(*(carry or ["*"])).alias("row"), whole.alias("whole"))
        .withColumn("known", seeds(F.col("whole")))
        .select("row", "known", _others(F.col("whole"), F.col("known")).alias("others"), F.monotonically_increasing_id().alias("id"))
        .checkpoint()
    )
    behind = marked.select("id", F.explode("others").alias("s")).join(trusted_patterns(marked, **options).withColumnRenamed("kind", "as"), F.col("s.before") == F.col("before"))
    more = behind.groupBy("id").agg(F.collect_list(F.col("s").withField("kind", F.col("as"))).alias("more"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    rank = lambda s: order[s.kind] * F.lit(1 << 40) + s.begin
    found = F.array_sort(F.concat("known", F.coalesce("more", F.array().cast(_SPAN))), lambda a, b: F.signum(rank(a) - rank(b)).cast("int"))
    return marked.join(more, "id", "left").select("row", "known", F.when(F.col("more").isNull(), F.col("known")).otherwise(found).alias("found"))


def joined(found: Column) -> Column:
    """Spans as text: kind:begin:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.begin, s.end)), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are masked once."""
    by_place = F.array_sort(found, lambda a, b: a.begin - b.begin)
    between = lambda done, s: F.concat(done.text, F.substring(text, done.at + 1, s.begin - done.at), F.concat(F.lit("<"), F.upper(s.kind), F.lit(">")))
    return F.aggregate(
        by_place,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(F.when(s.begin < done.at, done.text).otherwise(between(done, s)).alias("text"), F.greatest(done.at, s.end).alias("at")),
        lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text))),
    )


def mask(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """All rows and columns, personal data in the text masked."""
    found = find(docs, text, **options)
    own = F.col(f"row.{text}")
    return found.select(F.when(F.size("found") > 0, masked(own, F.col("found"))).otherwise(own).alias("__masked"), "row.*").select(
        *[F.col("__masked").alias(c) if c.lower() == text.lower() else F.col(f"`{c}`") for c in docs.columns]
    )


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts of each format, a digest of their spans, and all spans of every document."""
    kinds = F.transform("known", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return find(docs, carry=["doc_id"]).select("row.doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
