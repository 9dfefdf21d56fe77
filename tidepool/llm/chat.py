"""Chat formatting at the level of tokens.

Every turn is encoded by itself: its role and its text are encoded apart, and
reserved ids are spliced in around them, so no text can produce a control id.
Control strings that occur in a text are escaped, which also keeps the
rendered form readable back. Prefix sums of the turns' lengths place them in
the conversation and give the spans to compute the loss on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.byte_bpe import encode_text, load_encoding, load_ranks, pack_ids

#: Control strings of the rendered form: before a role, before a text, after it.
CONTROLS = ("### ", ": ", "</turn>\n")

#: Strings that a text must not hold unescaped.
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

SCHEMA = "role string, text string, header_ids binary, text_ids binary, n_chars long"


def escape(text: str) -> str:
    r"""Put a backslash before every backslash, ``###`` and ``</turn>``."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def reserved_ids(ranks_path: str) -> tuple[int, int, int]:
    """Ids for the three controls, after the last of the vocabulary."""
    first = max(load_ranks(ranks_path).values()) + 1
    return first, first + 1, first + 2


def format_turns(
    df: DataFrame,
    ranks_path: str,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    trained_role: str = "assistant",
) -> DataFrame:
    """Format conversations; one row per turn, to be read in order of ``start``.

    Returns ``conv_col``, ``turn_col``, ``ids`` (packed, with reserved ids),
    ``start`` (ids of the conversation before the turn), ``loss_start`` and
    ``loss_end`` (the text's ids if ``trained_role`` said it, an empty span
    otherwise) and ``n_chars`` (length of the rendered turn).

    Null roles and texts count as empty. Turns are ordered by ``turn_col``,
    nulls first, then role and text; repeated rows are turns of their own.
    Rows without a conversation id form one conversation."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        before_role, before_text, after_text = reserved_ids(ranks_path)
        for batch in batches:
            roles = [escape(role) for role in batch["role"]]
            texts = [escape(text) for text in batch["text"]]
            yield batch.assign(
                header_ids=[
                    pack_ids([before_role, *encode_text(encoding, role), before_text])
                    for role in roles
                ],
                text_ids=[pack_ids([*encode_text(encoding, text), after_text]) for text in texts],
                n_chars=[
                    len(role) + len(text) + sum(map(len, CONTROLS))
                    for role, text in zip(roles, texts, strict=True)
                ],
            )

    keys = [(conv_col, "conv"), (turn_col, "turn")]
    rows = df.select(
        *(F.col(c).alias(name) for c, name in keys),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")),
    )
    schema = ", ".join(f"{name} {df.schema[c].dataType.simpleString()}" for c, name in keys)
    turns = rows.mapInPandas(run, f"{schema}, {SCHEMA}")

    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    length = (F.length("header_ids") + F.length("text_ids")) / 4
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("end", F.sum(length.cast("long")).over(so_far))
    text_end = F.col("end") - 1
    text_start = F.col("end") - (F.length("text_ids") / 4).cast("long")
    return placed.select(
        *(F.col(name).alias(c) for c, name in keys),
        F.concat("header_ids", "text_ids").alias("ids"),
        (F.col("end") - length.cast("long")).alias("start"),
        F.when(F.col("role") == trained_role, text_start).otherwise(text_end).alias("loss_start"),
        text_end.alias("loss_end"),
        "n_chars",
    )


def read_back(formatted: DataFrame, ranks_path: str, conv_col: str = "conv_id") -> DataFrame:
    """Decode formatted conversations and digest what they say.

    Returns per conversation: ``n_turns``, ``turns_sha256`` over role, line
    feed, text, line feed of every turn, ``loss_chars`` and ``loss_sha256`` of
    the text under the loss spans, and ``formatted_chars``. Turns stream
    through in order, so a long conversation is never held whole."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        _, before_text, after_text = reserved_ids(ranks_path)

        def text_of(ids: np.ndarray) -> str:
            return unescape(encoding.decode_bytes(ids.tolist()).decode("utf-8"))

        state = None
        columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "chars"]

        def closed(conv, n_turns, turns, loss_chars, loss, chars):
            return conv, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                conv = None if pd.isna(row.conv) else row.conv
                if state is None or state[0] != conv:
                    if state is not None:
                        done.append(closed(*state))
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(row.ids, "<u4")
                middle = int(np.flatnonzero(ids == before_text)[0])
                last = int(np.flatnonzero(ids == after_text)[0])
                role, text = text_of(ids[1:middle]), text_of(ids[middle + 1 : last])
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                learned = text_of(ids[row.loss_start - row.start : row.loss_end - row.start])
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += row.n_chars
            yield pd.DataFrame(done, columns=columns)
        if state is not None:
            yield pd.DataFrame([closed(*state)], columns=columns)

    kind = formatted.schema[conv_col].dataType.simpleString()
    rows = formatted.select(
        F.col(conv_col).alias("conv"), "ids", "start", "loss_start", "loss_end", "n_chars"
    )
    digests = (
        rows.repartition("conv")
        .sortWithinPartitions("conv", "start")
        .mapInPandas(
            run,
            f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, "
            "loss_sha256 string, chars long",
        )
    )
    return digests.withColumnsRenamed({"conv": conv_col, "chars": "formatted_chars"})
