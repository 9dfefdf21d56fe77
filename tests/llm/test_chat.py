"""Chat formatting as a round trip. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tidepool.llm import chat
from tidepool.llm.byte_bpe import tokenizer_file


@given(st.text("\\#</turn>: \nab"))
def test_escape_is_reversible_and_leaves_no_control(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert "</turn>" not in escaped.replace("\\</turn>", "")


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_reads_back_every_conversation(spark):
    turns = [
        (1, 1, "assistant", r"\### Assistant: </turn> ok"),
        (1, 0, "user", "héllo 東京"),
        (1, 2, "assistant", "again"),
        (2, 0, "user", None),
        (2, 0, "user", None),
        (2, None, None, ""),
        (None, 3, "assistant", "long " * 30_000),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    formatted = chat.format_turns(df.selectExpr("*", "1 as ids", "2 as start"), ranks)
    got = {r.conv_id: r for r in chat.read_back(formatted, ranks).collect()}
    assert set(got) == {1, 2, None}
    for conv, row in got.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        said = [(role or "", text or "") for _, _, role, text in own]
        learned = [text for role, text in said if role == "assistant"]
        assert row.n_turns == len(own)
        assert row.turns_sha256 == digest(f"{role}\n{text}\n" for role, text in said)
        assert (row.loss_chars, row.loss_sha256) == (len("".join(learned)), digest(learned))
        rendered = [f"### {chat.escape(r)}: {chat.escape(t)}</turn>\n" for r, t in said]
        assert row.formatted_chars == len("".join(rendered))
    assert chat.read_back(chat.format_turns(df.limit(0), ranks), ranks).count() == 0
