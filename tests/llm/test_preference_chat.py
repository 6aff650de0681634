from stylestream.llm.preference_chat import format_pairs

SCHEMA = "conv_id long, turn long, role string, text string, prompt int"


def pairs(spark, chosen, rejected):
    a, b = (spark.createDataFrame([(*row, 1) for row in rows], SCHEMA) for rows in (chosen, rejected))
    return {r.conv_id: r for r in format_pairs(a, b).collect()}


def test_shared_turns_become_the_prompt_and_masks_cover_the_assistant(spark):
    # Made-up turns.
    start = [(1, 0, "system", "be kind"), (1, 1, "user", "hello \U0001f600")]
    chosen = [*start, (1, 3, "user", "thanks"), (1, 2, "assistant", "hi"), (1, 4, "assistant", "bye")]
    row = pairs(spark, chosen, [*start, (1, 2, "assistant", "what?")])[1]
    assert row.prompt == "<|system|>\nbe kind<|end|>\n<|user|>\nhello \U0001f600<|end|>\n" and row.shared_turns == 2
    assert row.chosen == "<|assistant|>\nhi<|end|>\n<|user|>\nthanks<|end|>\n<|assistant|>\nbye<|end|>\n"
    assert [row.chosen[m.begin : m.end] for m in row.chosen_mask] == ["hi<|end|>\n", "bye<|end|>\n"]
    assert [row.rejected[m.begin : m.end] for m in row.rejected_mask] == ["what?<|end|>\n"]


def test_odd_conversations(spark):
    same = [(2, 0, "user", "x"), (2, 0, "user", "x"), (2, 1, None, None)]
    longer = [(3, 0, "user", "x")]
    found = pairs(spark, [*same, *longer, (4, 0, "user", "only")], [*same, *longer, (3, 1, "assistant", "y" * 100_000), (5, None, "user", "z")])
    assert (found[2].chosen, found[2].rejected, found[2].shared_turns) == ("", "", 2)
    assert found[2].prompt == "<|user|>\nx<|end|>\n<||>\n<|end|>\n"
    assert found[3].chosen == "" and len(found[3].rejected) > 100_000
    assert (found[4].prompt, found[4].rejected) == ("", None) and found[4].chosen.startswith("<|user|>\nonly")
    assert found[5].chosen is None and found[5].chosen_mask is None
    assert pairs(spark, [], []) == {}
