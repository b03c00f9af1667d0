"""Chat formatting with a loss mask aligned to tokens.

Each conversation is rendered whole and encoded once with character offsets.
The turns whose text is to be learnt are spans of the rendered string; a
binary search in the sorted token offsets finds the tokens of each span.  The
control strings are special tokens, so no token crosses a span's edge.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = ("conv_id long, n_turns long, formatted string, n_tokens long, "
             "loss_tokens array<struct<first:long,last:long>>, loss_spans array<struct<start:long,end:long>>")


def escape(text: str) -> str:
    """Put a backslash into every ``<|`` so that a text cannot hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], loss_role: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the texts of ``loss_role`` in it."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        at += len(head)
        if role == loss_role:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        out += [head, body, END]
    return "".join(out), spans


def tokenizer(definition: str):
    """A tokenizer that knows the control strings and reports untrimmed offsets."""
    from tokenizers import AddedToken, Tokenizer, processors
    known = Tokenizer.from_str(definition)
    known.no_truncation()
    known.no_padding()
    known.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
    known.post_processor = processors.ByteLevel(trim_offsets=False)
    return known


def token_spans(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last + 1 token of every span, by binary search in the sorted offsets."""
    edges = np.array(offsets, np.int64).reshape(-1, 2)
    spans = np.array(spans, np.int64).reshape(-1, 2)
    first = np.searchsorted(edges[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(edges[:, 0], spans[:, 1], side="left")
    return [*zip(first.tolist(), np.maximum(first, last).tolist(), strict=True)]


def format_conversations(rows: DataFrame, tokenizer_file: str, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: the rendered text, its token count and the loss mask.

    ``rows`` has conv_id, turn, role and text; a null role or text is empty,
    a null turn comes first, and rows equal in turn are ordered by role and
    text.  Turns are sorted by Spark and streamed, so a task holds one
    conversation at a time, as does its output row.  ``loss_tokens`` are token
    ranges and ``loss_spans`` the stretches of the string that they cover.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                        ("n_tokens", pa.int64()),
                        ("loss_tokens", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def conversations(batches: Iterator[pa.RecordBatch]):
        held, turns = None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if turns and conv != held:
                    yield held, turns
                    turns = []
                held = conv
                turns.append((role, text))
        if turns:
            yield held, turns

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, done, size = tokenizer(definition.value), [], 0
        for conv, turns in conversations(batches):
            text, spans = render(turns, loss_role)
            offsets = known.encode(text, add_special_tokens=False).offsets
            tokens = token_spans(offsets, spans)
            covered = [(offsets[a][0], offsets[b - 1][1]) for a, b in tokens if a < b]
            done.append({"conv_id": conv, "n_turns": len(turns), "formatted": text, "n_tokens": len(offsets),
                         "loss_tokens": [{"first": a, "last": b} for a, b in tokens],
                         "loss_spans": [{"start": a, "end": b} for a, b in covered]})
            size += len(text)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    empty = F.lit("")
    ordered = (rows.select("conv_id", "turn", F.coalesce("role", empty).alias("role"),
                           F.coalesce("text", empty).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "role", "text"))
    return ordered.mapInArrow(build, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURNS.findall(formatted)]


def read_loss(formatted: str, spans) -> str:
    """All text under the loss mask, in order and without escapes."""
    return "".join(unescape(formatted[a:b]) for a, b in spans)
