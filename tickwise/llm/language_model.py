"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are quantised to powers of two.  An n-gram of
level q is entered in the filter q times, once per level, and its level is read
back by probing level after level until one is missing; errors only ever raise
a count.  Spark counts the n-grams in hashed parts, and each part builds its own
slices of the filter, as large as its n-grams need.  The slices of words are
broadcast, and those of pairs up to a bound.  Pairs of the other slices are
sent, with the levels of their words, to the tasks that hold these slices.

Scores under plain smoothed word counts need each word's exact count.  The
most frequent words, whose number is bounded, are broadcast with their counts;
all occurrences of a rarer word meet in the task that counts it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, mix, pieces, running_hash, span_hash, word_spans
from .exchange import FLUSH_BYTES, Packer, bound_batches, exchange, packed_schema, part_of, parts, unpack
from .jaccard_join import RUNS, pack_runs, read_runs

END = np.uint64(0x7D2F_1C35_9A4B_E681)  # stands for the end of a text, and so for what is before its start
PROBES = 6
FILTER_BYTES = 128 << 20  # of pair slices that are broadcast
HEAD_WORDS = 1 << 17
PAIR_WEIGHT = 0.2
WORDS, PAIRS, SLICE = range(3)  # what a packed row holds


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, each row closed by END, and the tokens per row."""
    data = LOWER[data]
    start, end, words = word_spans(data, offsets)
    out = np.full(len(start) + len(words), END)
    out[np.arange(len(start)) + np.repeat(np.arange(len(words)), words)] = span_hash(running_hash(data), start, end)
    return out, words + 1


def pair_hashes(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    before = np.append(END, tokens[:-1])
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens)


def levels(counts: np.ndarray) -> np.ndarray:
    """Quantised counts: 1, 2-3, 4-7 and so on are levels 1, 2, 3."""
    return np.frexp(counts.astype(np.float64))[1]


def level_counts(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for."""
    return np.where(level > 1, np.sqrt(2) * np.exp2(level - 1.0), level)


def _places(keys: np.ndarray, level: int | np.ndarray, probe: int, bits: np.ndarray) -> np.ndarray:
    entry = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64)
                + np.uint64(0xC2B2AE3D27D4EB4F * probe & 2**64 - 1))
    return (entry >> np.uint64(32)) * bits >> np.uint64(32)


def build_slice(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The packed bits of one slice, half of them set."""
    level = levels(counts)
    bits = np.zeros(max(64, -int(-int(level.sum()) * PROBES / np.log(2) // 8) * 8), bool)
    for now in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= now], level[level >= now]
        for probe in range(PROBES):
            bits[_places(keys, now, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class CountFilter:
    """The slices of all parts, one after another, and the training totals."""

    bits: np.ndarray
    start: np.ndarray
    tokens: int
    distinct: int

    def level(self, keys: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 if it is unseen."""
        part = part_of(keys, len(self.start) - 1)
        offset, size = self.start[:-1][part], (np.diff(self.start)[part] * 8).astype(np.uint64)
        out, left = np.zeros(len(keys), np.int64), np.flatnonzero(size > 0)
        while len(left):
            for probe in range(PROBES):
                at = _places(keys[left], out[left] + 1, probe, size[left]).astype(np.int64)
                left = left[self.bits[offset[left] + (at >> 3)] >> (at & 7).astype(np.uint8) & 1 == 1]
            out[left] += 1
        return out


@dataclass
class Model:
    """What is broadcast: the filters, of pairs only the first ``near`` slices, and the most frequent
    words with exact counts."""

    words: CountFilter
    pairs: CountFilter
    near: int
    head: dict[str, np.ndarray]


def count_filter(docs: DataFrame, most_bytes: int = FILTER_BYTES) -> tuple[Model, DataFrame]:
    """Model of the words and word pairs of ``docs`` (text), and the pair slices (part, bits) beyond
    the ``most_bytes`` that it holds."""
    n = parts(docs.sparkSession)
    names = ["keys", "counts", "pairs", "repeated", "times"]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, once, more = Packer(n, ["keys", "counts"]), Packer(n, ["pairs"]), Packer(n, ["repeated", "times"])
        held, size = [], 0
        schema = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in names)])

        def full(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                yield pa.RecordBatch.from_pylist(batch.to_pylist(), schema)

        def add_up() -> Iterator[pa.RecordBatch]:
            """Pairs that were held up to now: those seen once alone, others with their counts."""
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            single, several = keys[counts == 1], keys[counts > 1]
            yield from full(once.add(part_of(single, n), single))
            yield from full(more.add(part_of(several, n), several, counts[counts > 1].astype(np.uint32)))

        for _, data, offsets in pieces(batches):
            tokens, _ = token_hashes(data, offsets)
            keys, counts = np.unique(tokens, return_counts=True)
            yield from full(words.add(part_of(keys, n), keys, counts.astype(np.uint32)))
            held.append(pair_hashes(tokens))
            size += held[-1].nbytes
            if size >= FLUSH_BYTES:
                yield from add_up()
                held, size = [], 0
        if held:
            yield from add_up()
        for packer in (words, once, more):
            yield from full(packer.flush())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        items = unpack(batches, {"keys": np.uint64, "counts": np.uint32, "pairs": np.uint64, "repeated": np.uint64,
                                 "times": np.uint32})
        words, which = np.unique(items["keys"], return_inverse=True)
        counts = np.bincount(which, items["counts"], len(words)).astype(np.int64)
        pairs, which = np.unique(np.concatenate([items["pairs"], items["repeated"]]), return_inverse=True)
        often = (np.bincount(which[:len(items["pairs"])], minlength=len(pairs))
                 + np.bincount(which[len(items["pairs"]):], items["times"], len(pairs)).astype(np.int64))
        top = np.argsort(-counts, kind="stable")[:HEAD_WORDS // n]
        yield pa.RecordBatch.from_pylist([{
            "part": batches[0].column(0)[0].as_py(), "word_bits": build_slice(words, counts).tobytes(),
            "bits": build_slice(pairs, often).tobytes(), "tokens": int(counts.sum()),
            "distinct": len(words), "words": words[top].tobytes(), "word_counts": counts[top].tobytes()}], pa.schema([
                ("part", pa.int32()), ("word_bits", pa.binary()), ("bits", pa.binary()), ("tokens", pa.int64()),
                ("distinct", pa.int64()), ("words", pa.binary()), ("word_counts", pa.binary())]))

    rows = exchange(docs.select("text").mapInArrow(spread, packed_schema(names)), build,
                    "part int, word_bits binary, bits binary, tokens long, distinct long, words binary, "
                    "word_counts binary").checkpoint()
    sizes = np.zeros(n, np.int64)
    for r in rows.select("part", F.octet_length("bits").alias("size")).collect():
        sizes[r["part"]] = r["size"]
    near = int(np.searchsorted(np.cumsum(sizes), most_bytes, side="right"))
    found = sorted(rows.withColumn("bits", F.when(F.col("part") < near, F.col("bits"))).toLocalIterator(),
                   key=lambda r: r["part"])
    tokens, distinct = sum(r["tokens"] for r in found), sum(r["distinct"] for r in found)

    def joined(name: str) -> CountFilter:
        sizes = np.zeros(n, np.int64)
        for r in found:
            sizes[r["part"]] = len(r[name] or b"")
        return CountFilter(np.frombuffer(b"".join(r[name] or b"" for r in found), np.uint8),
                           np.append(0, np.cumsum(sizes)), tokens, distinct)

    words = np.frombuffer(b"".join(r["words"] for r in found), np.uint64)
    counts, order = np.frombuffer(b"".join(r["word_counts"] for r in found), np.int64), np.argsort(words)
    return (Model(joined("word_bits"), joined("bits"), near, {"words": words[order], "counts": counts[order]}),
            rows.where(F.col("part") >= near).select("part", "bits"))


def token_scores(known: CountFilter, word: np.ndarray, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """log10 probability of tokens after the ones before them, from the levels of both and of the pair."""
    alone = (level_counts(word) + 0.5) / (known.tokens + 0.5 * (known.distinct + 1))
    before = level_counts(before)
    together = np.minimum(level_counts(pair), before) / np.maximum(before, 1)
    return np.log10(PAIR_WEIGHT * together + (1 - PAIR_WEIGHT) * alone)


def score_documents(docs: DataFrame, learnt: Column, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """Scores of every document under a model of those for which ``learnt`` is true.

    ``docs`` has unique doc_id and text; a null text is only its end.  Returns
    doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (under
the filter's word and word-pair counts).  ``most_bytes`` of pair counts are
    broadcast; the scores don't depend on it.
    """
    spark, n = docs.sparkSession, parts(docs.sparkSession)
    bound_batches(spark)
    docs = docs.select("doc_id", "text", F.coalesce(learnt, F.lit(False)).alias("learnt"))
    model, far_slices = count_filter(docs.where("learnt"), most_bytes)
    known, shared = model.words, spark.sparkContext.broadcast(model)
    totals = CountFilter(np.zeros(0, np.uint8), np.zeros(1, np.int64), known.tokens, known.distinct)
    schema = pa.schema([("part", pa.int32()), ("source", pa.int32()), ("ids", pa.binary()), ("sizes", pa.binary()),
                        ("runs", pa.binary()), ("low", pa.binary()), ("high", pa.binary()), ("doc_id", pa.int64()),
                        ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("logs", pa.float64()),
                        ("score", pa.float64())])
    sums = "doc_id long, n_tokens long, n_known long, logs double, score double"

    def padded(columns: dict, rows: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs, near, head = (getattr(shared.value, f) for f in ("words", "pairs", "near", "head"))
        held, far_pairs, size = [], [], 0

        def flush():
            part, ids, flags, rest = (np.concatenate(c) for c in zip(*held, strict=True))
            packed = [pack_runs(part, WORDS, ids, flags, rest.astype(np.uint32),
                                (rest >> np.uint64(32)).astype(np.uint16))]
            if far_pairs:
                part, ids, keys, both = (np.concatenate(c) for c in zip(*far_pairs, strict=True))
                packed.append(pack_runs(part, PAIRS, ids, np.zeros(len(ids), np.uint32), keys.astype(np.uint32),
                                        keys >> np.uint64(32) << np.uint64(32) | both))
            for batch in chain(*packed):
                yield padded(dict(zip(batch.schema.names, batch.columns, strict=True)), 1)

        for rows, data, offsets in pieces(batches):
            tokens, counts = token_hashes(data, offsets)
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.minimum(np.searchsorted(head["words"], tokens), max(0, len(head["words"]) - 1))
            frequent = head["words"][at] == tokens if len(head["words"]) else np.zeros(len(tokens), bool)
            logs = np.log10(head["counts"][at[frequent]] + 0.5)
            total = lambda x, r=row, c=counts: pa.array(np.bincount(r, x, len(c)))
            ids = rows.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            words, which = np.unique(tokens, return_inverse=True)
            word = known.level(words)[which]
            before, both = np.append(known.level(np.array([END])), word[:-1]), pair_hashes(tokens)
            scores = token_scores(known, word, before, pairs.level(both))
            if near < n and (far := part_of(both, n) >= near).any():
                scores[far] = 0
                far_pairs.append((part_of(both[far], n), ids[row[far]], both[far],
                                  (word[far] << 8 | before[far]).astype(np.uint64)))
                size += 2 * far_pairs[-1][2].nbytes
            yield padded({"part": pa.array(part_of(mix(ids), n)), "doc_id": rows.column(0),
                          "n_tokens": pa.array(counts), "score": total(scores),
                          "n_known": pa.array(np.bincount(row[frequent], minlength=len(counts))),
                          "logs": pa.array(np.bincount(row[frequent], logs, len(counts)))}, len(counts))
            rare = ~frequent
            learnt = np.array(rows.column(2).to_pylist(), np.uint32)
            held.append((part_of(tokens[rare], n), ids[row[rare]], learnt[row[rare]], tokens[rare]))
            size += tokens.nbytes
            if size > FLUSH_BYTES:
                yield from flush()
                held, far_pairs, size = [], [], 0
        if held:
            yield from flush()

    def pair_sums(items: list[np.ndarray], slices: list[pa.Buffer]) -> pa.RecordBatch:
        _, ids, _, low, high = items
        keys = high >> np.uint64(32) << np.uint64(32) | low
        word, before = (high >> np.uint64(8) & np.uint64(255)).astype(np.int64), (high & np.uint64(255)).astype(np.int64)
        bits = np.frombuffer(slices[0], np.uint8) if slices else np.zeros(0, np.uint8)
        pair = CountFilter(bits, np.array([0, len(bits)]), 0, 0).level(keys)
        ids, row = np.unique(ids, return_inverse=True)
        zero = pa.array(np.zeros(len(ids), np.int64))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), zero, zero, zero.cast(pa.float64()),
             pa.array(np.bincount(row, token_scores(totals, word, before, pair), len(ids)))],
            [c.split()[0] for c in sums.split(", ")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = {WORDS: [], PAIRS: [], SLICE: []}
        for batch in batches:
            yield batch.filter(batch.column(7).is_valid()).select(range(7, 12))
            for source, rows in packed.items():
                rows.append(batch.filter(pc.equal(batch.column(1), source)).select(range(7)))
        if (items := read_runs(packed[PAIRS], np.uint64)) is not None:
            yield pair_sums(items, [x.as_buffer() for batch in packed[SLICE] for x in batch.column(5)])
        items = read_runs(packed[WORDS], np.uint16)
        if items is None:
            return
        _, ids, learnt, low, high = items
        words, which = np.unique(low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32), return_inverse=True)
        counts = np.bincount(which, learnt, len(words))[which]
        ids, row = np.unique(ids, return_inverse=True)
        zero = np.zeros(len(ids))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids.view(np.int64)), pa.array(zero.astype(np.int64)),
             pa.array(np.bincount(row[counts > 0], minlength=len(ids))),
             pa.array(np.bincount(row, np.log10(counts + 0.5), len(ids))), pa.array(zero)],
            [c.split()[0] for c in sums.split(", ")])

    rows = docs.mapInArrow(score, f"{RUNS}, {sums}")
    if model.near < n:
        rows = rows.unionByName(far_slices.select("part", F.lit(SLICE).alias("source"), F.col("bits").alias("low")),
                                allowMissingColumns=True)
    both = exchange(rows, count, sums)
    base = np.log10(known.tokens + 0.5 * (known.distinct + 1))
    return (both.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "score")))
            .select("doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
                    (F.col("logs") - F.lit(float(base)) * F.col("n_tokens")).alias("base_score"), "score"))
