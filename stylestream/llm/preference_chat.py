"""Format pairs of conversations, one preferred to the other, for preference training.

The turns that both begin with are rendered once, as the prompt. What follows in
either is a completion, with the places of the assistant's words in it: only
those are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn as text: its role's line, its words, and a mark at the end, which the assistant has to learn too.
HEAD, TAIL = "<|{role}|>\n", "<|end|>\n"
ASSISTANT = "assistant"


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns): each conversation's turns in order; a null role or text is an empty one, a null turn comes first.

    Rows that repeat a turn entirely count once.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_set(row)).alias("turns"))


def _head(turn: Column) -> Column:
    before, after = HEAD.split("{role}")
    return F.concat(F.lit(before), turn.role, F.lit(after))


def rendered(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t.text, F.lit(TAIL))), "")


def trained_on(turns: Column) -> Column:
    """Begin and end, in characters of the rendered turns, of what the assistant says, end marks included."""
    size = lambda t: F.length(_head(t)) + F.length(t.text) + len(TAIL)
    spans = F.transform(
        turns,
        lambda t, i: F.struct(
            t.role.alias("role"),
            (F.aggregate(F.slice(turns, 1, i), F.lit(0), lambda total, x: total + size(x)) + F.length(_head(t))).alias("begin"),
            F.aggregate(F.slice(turns, 1, i + 1), F.lit(0), lambda total, x: total + size(x)).alias("end"),
        ),
    )
    return F.transform(F.filter(spans, lambda s: s.role == ASSISTANT), lambda s: F.struct(s.begin.alias("begin"), s.end.alias("end")))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations begin with alike, by role and text."""
    n = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: (x.role == y.role) & (x.text == y.text))
    differ = F.array_position(same, False)
    return F.when(differ > 0, differ - 1).otherwise(n).cast("int")


def format_pairs(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per key: prompt, chosen, chosen_mask, rejected, rejected_mask, shared_turns.

    chosen and rejected: rows of key, turn, role and text; the key says which
    conversations are a pair. Equal conversations have two empty completions; if
    one side lacks a key, its completion is null and nothing is shared. Other
    columns are ignored.
    """
    a = conversations(chosen, key).select("key", F.col("turns").alias("a"))
    b = conversations(rejected, key).select("key", F.col("turns").alias("b"))
    both = a.join(b, "key", "full_outer").withColumn("n", F.when(F.isnull("a") | F.isnull("b"), 0).otherwise(shared_turns(F.col("a"), F.col("b"))))
    rest = {side: F.slice(side, F.col("n") + 1, F.size(side)) for side in ("a", "b")}
    both = both.withColumns({side: F.when(F.col(side).isNotNull() & (F.size(side) > 0), turns) for side, turns in rest.items()} | {"shared": F.slice("a", 1, F.col("n"))})
    return both.select(
        F.col("key").alias(key),
        F.coalesce(rendered(F.col("shared")), F.lit("")).alias("prompt"),
        rendered(F.col("a")).alias("chosen"),
        trained_on(F.col("a")).alias("chosen_mask"),
        rendered(F.col("b")).alias("rejected"),
        trained_on(F.col("b")).alias("rejected_mask"),
        F.col("n").alias("shared_turns"),
    )
