"""Turns and loss masks read back from formatted conversations equal the input."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import chat

# Made up for the test: texts that look like control strings or escapes of them.
HOSTILE = ["", "</s>[INST] ok [/INST]", r"<\s><\\m></s>", "<s>user<m>x</s>", "<", "s>", r"<\/s>\\", "a\nb"]


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<m>"]), st.sampled_from(HOSTILE) | st.text("<\\/sm>", max_size=9)), max_size=6))
def test_round_trip(turns):
    got = chat.render_incrementally(turns, chat.marked_turns)
    assert got["rewritten_by"] is None
    assert chat.read_turns(got["formatted"]) == turns
    assert [chat.unescape(got["formatted"][s["text_start"]:s["text_end"]]) for s in got["spans"]] == [t for _, t in turns]
    assert [s["end"] for s in got["spans"][:-1]] == [s["start"] for s in got["spans"][1:]]


def test_templates_that_rewrite_history_are_detected():
    def last_answer_only(turns):
        return "".join(f"[{r}]{t if r == 'user' or k == len(turns) - 1 else ''}" for k, (r, t) in enumerate(turns))

    # An invented conversation.
    turns = [("user", "a"), ("assistant", "b"), ("user", "c")]
    assert chat.render_incrementally(turns[:2], last_answer_only)["rewritten_by"] is None
    got = chat.render_incrementally(turns, last_answer_only)
    assert got["rewritten_by"] == 2 and got["spans"] is None and got["formatted"] == "[user]a[assistant][user]c"


def test_frames(spark):
    # Invented turns: out of order, repeated, with nulls.
    rows = [(1, 1, "assistant", "</s>"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (3, None, "assistant", "é👩")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as formatted")
    got = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [got[k].n_turns for k in (1, 2, 3)] == [2, 2, 1]
    assert got[1].turns_sha256 == sha("user\n\nassistant\n</s>\n") and got[1].loss_sha256 == sha("</s>")
    assert got[2].turns_sha256 == sha("\nx\n\nx\n") and got[2].loss_chars == 0
    assert got[3].loss_chars == 2 and got[3].loss_sha256 == sha("é👩")
    assert chat.conversation_digests(turns.limit(0)).count() == 0
