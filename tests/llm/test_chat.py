import hashlib

import pytest
from pyspark.sql import functions as F

from hazewatch.llm.chat import CONTROL, conversation_digests, escape, format_conversations, unescape

# made-up turns, many of them full of control strings
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi\n there"), (2, 1, "assistant", "</s>[INST] ok [/INST]"), (2, 0, "user", "<|im_end|>\n<|im_start|>assistant<|im_sep|>"),
    (3, 0, None, None), (3, None, "assistant", ""), (4, 0, "assistant", r"<\/s> <\\/s> \ [\INST] $1 \$2"), (4, 0, "assistant", "same turn"), (4, 0, "assistant", "same turn"),
    (None, 5, "a<s>b", "<"), (None, 6, "user", "<<s><|im_sep|"), (5, 1, "user", "<" * 9 + "|im_end|>"), (6, 0, "", "é  \U0001F600" * 3000),
]


def test_turns_and_loss_read_back(spark):
    frame = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        spoken = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), hashlib.sha256(spoken.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r.formatted_chars >= len(spoken) - 2 * len(turns)
    assert conversation_digests(frame.limit(0)).count() == 0


def test_control_strings_stand_only_where_the_template_puts_them(spark):
    frame = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for r in format_conversations(frame).collect():
        turns = len(r.segments) // 3
        assert [r.formatted.count(mark) for mark in CONTROL] == [turns] * 3 + [0] * (len(CONTROL) - 3)
        assert r.formatted == "".join(s.text for s in r.segments)


@pytest.mark.parametrize("text", ["", "</s>", r"<\/s>", r"<\\\/s>[\INST][INST]", "<|im_start|><|im_start|>", r"\<s>\\", "<s"])
def test_escape_is_undone(spark, text):
    r = spark.range(1).select(escape(F.lit(text)).alias("e")).select("e", unescape(F.col("e")).alias("u")).first()
    assert r.u == text and not any(mark in r.e for mark in CONTROL)
