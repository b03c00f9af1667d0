"""Removal of passages that occur more than once anywhere in a corpus.

A passage is a string of ``length`` bytes.  Every passage is filed under its
anchor, the short string inside it with the smallest hash, so equal passages
have equal anchors at equal places, wherever they start.  The stretch of all
passages around one anchor is handled at once:

* a stretch that occurs again as a whole is repeated as a whole;
* the different stretches around equal anchors are cut into blocks, counted
  from the anchor.  A suffix array of the block sequences puts those that
  share enough blocks to hold a common passage side by side, and only these
  are compared passage by passage.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import mix, pieces, running_hash, span_hash
from .exchange import bound_batches, parts, stored
from .suffix_groups import suffix_array

ANCHOR, BLOCK = 32, 48
SEARCHED_BYTES = 1 << 18  # of text at once: finding anchors takes some 64 bytes of memory for each


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` neighbours."""
    padded = np.append(values, np.full(-len(values) % width, 2**64 - 1, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int):
    """(row, start, passages, anchor place, anchor hash, stretch hash) of every stretch.

    ``start`` is the first byte in the row and ``passages`` the number of
    passages, which start at consecutive bytes.
    """
    empty = [np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64)]
    if len(data) < length:
        return empty
    prefix = running_hash(data)
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hash(prefix, at, at + ANCHOR)
    place = np.uint64(2 ** max(24, len(data).bit_length()) - 1)
    anchor = (_lowest(hashes & ~place | at.astype(np.uint64), length - ANCHOR + 1) & place).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(row[:len(anchor)] == row[length - 1:])
    if not len(start):
        return empty
    anchor = anchor[start]
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)))
    count = np.diff(np.append(new, len(start)))
    first, anchor = start[new], anchor[new]
    whole = span_hash(prefix, first, first + count - 1 + length) ^ mix((anchor - first).astype(np.uint64))
    return row[first], first - offsets[row[first]], count, anchor - first, hashes[anchor], whole


def find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """One row per stretch of ``docs`` (doc_id, text); long texts are searched in overlapping parts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches, limit=SEARCHED_BYTES):
            for at in range(0, max(1, len(data) - length + 1), SEARCHED_BYTES):
                part, bounds = data, offsets
                if rows.num_rows == 1:  # each passage starts in one part and lies in it as a whole
                    part = data[at:at + SEARCHED_BYTES + length - 1]
                    bounds = np.array([0, len(part)])
                row, start, count, place, anchor, whole = anchored_stretches(part, bounds, length)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), pa.array((start + at).astype(np.int32)),
                     pa.array(count.astype(np.int32)), pa.array(place.astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64))],
                    ["doc_id", "start", "passages", "place", "anchor", "whole"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, start int, passages int, place int, anchor long, whole long")


def share_blocks(strings: list[np.ndarray], least: int) -> np.ndarray:
    """Which strings have a run of ``least`` symbols in common with another one.

    Symbols are 64-bit hashes.  Equal suffix beginnings are neighbours in the
    suffix array of all strings, so one comparison per neighbour suffices.
    """
    owner = np.repeat(np.arange(len(strings)), [len(s) + 1 for s in strings])
    symbols = np.concatenate([np.append(s, np.uint64(0)) for s in strings])
    _, ids, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    # What occurs once is in no common run; it ends runs, as the end of a string does.
    ids = np.where((counts[ids] > 1) & (symbols != 0), ids + 1, 0)
    filled = ids > 0
    run_start = np.flatnonzero(filled & np.append(True, ~filled[:-1]))
    run_end = np.flatnonzero(filled & np.append(~filled[1:], True)) + 1
    long = run_end - run_start >= least
    kept = np.zeros(len(ids) + 1, np.int64)
    kept[run_start[long]] += 1
    np.subtract.at(kept, np.minimum(run_end[long] + 1, len(ids)), 1)  # with the 0 that ends the run
    kept = np.cumsum(kept[:-1]) > 0
    out = np.zeros(len(strings), bool)
    if not kept.any():
        return out
    _, text = np.unique(ids[kept], return_inverse=True)
    owner, ended = owner[kept], ids[kept] == 0
    text = text + (0 if ended.any() else 1)
    order = np.array(suffix_array(text.tolist()))
    text = np.append(np.where(ended, 0, text), np.zeros(least, np.int64))
    a, b = order[:-1], order[1:]
    same = np.ones(len(a), bool)
    for k in range(least):
        same &= (text[a + k] == text[b + k]) & (text[a + k] > 0)
    out[owner[a[same]]] = out[owner[b[same]]] = True
    return out


def common_passages(place: np.ndarray, anchor: np.ndarray, texts: list[bytes], length: int):
    """First and last passage of each stretch that some other stretch has too (-1: none).

    ``anchor`` is each stretch's anchor hash, ``place`` where it lies.
    """
    first, last = np.full(len(texts), -1), np.full(len(texts), -1)
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.cumsum(sizes) - sizes
    prefix = running_hash(data)
    before, after = place // BLOCK, (sizes - place) // BLOCK
    blocks = []
    for i in range(len(texts)):
        column = np.arange(-before[i], after[i])
        at = begin[i] + place[i] + column * BLOCK
        blocks.append(mix(span_hash(prefix, at, at + BLOCK) ^ anchor[i]
                          ^ mix((column + 2**20).astype(np.uint64))) | np.uint64(1))
    near = np.flatnonzero(share_blocks(blocks, (length - BLOCK + 1) // BLOCK))
    if not len(near):
        return first, last
    count = sizes[near] - length + 1
    owner = np.repeat(near, count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = begin[owner] + number
    _, which, found = np.unique(span_hash(prefix, at, at + length), return_inverse=True, return_counts=True)
    again = found[which] > 1
    owner, number = owner[again], number[again]
    if len(owner):
        head = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        first[owner[head]] = number[head]
        last[owner[head]] = number[np.append(head[1:], len(owner)) - 1]
    return first, last


def repeated_stretches(docs: DataFrame, stretches: DataFrame, length: int) -> DataFrame:
    """(whole, first, last): for each stretch with repeated passages, which of them are."""
    kinds = (stretches.groupBy("anchor", "whole")
             .agg(F.count("*").alias("k"), F.min(F.struct("doc_id", "start", "passages", "place")).alias("at")))
    kinds = stored(kinds, "stretch-kinds")
    full = kinds.where("k > 1").select("whole", F.lit(0).alias("first"), (F.col("at.passages") - 1).alias("last"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    # One example of each different stretch around equal anchors, with its text.
    asked = (kinds.join(mixed, "anchor", "left_semi")
             .groupBy("at.doc_id").agg(F.collect_list(F.struct(
                 "at.start", (F.col("at.passages") + length - 1).alias("size"), "at.place", "anchor", "whole",
                 (F.col("k") > 1).alias("known"))).alias("asked")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text.encode()
                out += [{"anchor": w["anchor"], "whole": w["whole"], "place": w["place"], "known": w["known"],
                         "piece": text[w["start"]:w["start"] + w["size"]]} for w in wanted]
                if len(out) > 10_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("anchor", pa.int64()), ("whole", pa.int64()), ("place", pa.int32()),
                        ("known", pa.bool_()), ("piece", pa.binary())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            rows = pa.Table.from_batches(held)
            first, last = common_passages(rows["place"].to_numpy().astype(np.int64),
                                          rows["anchor"].to_numpy().view(np.uint64), rows["piece"].to_pylist(), length)
            new = (first >= 0) & ~np.array(rows["known"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["whole"].to_numpy()[new]), pa.array(first[new].astype(np.int32)),
                 pa.array(last[new].astype(np.int32))], ["whole", "first", "last"])

    part = (docs.select("doc_id", "text").join(asked, "doc_id").select("text", "asked")
            .mapInArrow(cut, "anchor long, whole long, place int, known boolean, piece binary")
            .repartition(parts(docs.sparkSession), "anchor")
            .mapInArrow(compare, "whole long, first int, last int"))
    return full.unionByName(part)


def remove_repeats(docs: DataFrame, length: int = 400, characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, ...) with every byte removed that lies in a repeated passage.

    A passage is repeated if its ``length`` bytes (UTF-8) also start anywhere
    else, in the same document or another one; all occurrences go, and what is
    repeated is judged on the texts as given.  Adds ``kept`` (binary, as a cut
    can fall inside a character), ``n_removed`` and ``n_spans``, the number of
    maximal removed runs, replacing columns of these names.  With
    ``characters``, what a cut leaves of a character goes too, so ``kept`` is
    valid UTF-8.  ``doc_id`` must be unique.  Null and short texts lose nothing; a null text is empty.
    """
    bound_batches(docs.sparkSession)
    docs = docs.drop("kept", "n_removed", "n_spans")
    stretches = stored(find_stretches(docs, length), "stretches")
    found = repeated_stretches(docs, stretches, length)
    spans = (stretches.join(found, "whole")
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
                 (F.col("start") + F.col("first")).alias("a"),
                 (F.col("start") + F.col("last") + length).alias("b")))).alias("_spans")))

    @F.arrow_udf("struct<kept:binary,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, cuts in zip(texts, spans, strict=True):
            text, at, out, n = (text.as_py() or "").encode(), 0, [], 0
            for span in cuts.as_py() or ():
                if span["a"] > at or not n:
                    out.append(text[at:span["a"]])
                    n += 1
                at = max(at, span["b"])
            out.append(text[at:])
            if characters and n:
                out = [part.decode(errors="ignore").encode() for part in out]
            kept.append(b"".join(out))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(runs, pa.int64())], ["kept", "n_removed", "n_spans"])

    return (docs.join(spans, "doc_id", "left").withColumn("_cut", cut("text", "_spans"))
            .select(*docs.columns, "_cut.*"))
