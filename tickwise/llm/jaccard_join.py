"""Exact similarity join of documents on the Jaccard overlap of their word n-grams.

Documents with equal n-gram sets count as one set.  A shuffle of packed n-gram
hashes finds, for every set, which of its n-grams occur in other sets; sets
with too few of them are similar to none and drop out.  The others fall into
neighbourhoods: by the prefix principle two similar sets share one of their
rarest n-grams.  Inside a neighbourhood a signature tree does the join: nodes
hold OR-combined bitmaps and size ranges, and a dual traversal skips every
pair of nodes whose largest possible overlap is too small or whose sets are
all linked already, so a group of near copies costs about one comparison each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.components import connected_components

from .arrays import LOWER, mix, ngram_hash, pieces, running_hash, span_hash, word_spans
from .exchange import FLUSH_BYTES, bound_batches, exchange, part_of, parts

VALUE = np.uint64(2**52 - 1)
LEAF, FAN = 32, 8
# A neighbourhood with more shared n-grams than this is joined in chunks by several tasks.
CHUNK_TOKENS = 4_000_000


def row_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes (52 bits) of each row, row after row, and their number per row.

    A row of fewer than ``width`` words, but not none, has its whole word sequence as one.
    """
    data = LOWER[data]
    start, end, words = word_spans(data, offsets)
    hashes = span_hash(running_hash(data), start, end)
    row = np.repeat(np.arange(len(words), dtype=np.uint64), words)
    grams, rows = ngram_hash(hashes, width), row[:max(0, len(row) - width + 1)]
    inside = rows == row[width - 1:]
    grams, rows = [grams[inside]], [rows[inside]]
    first = np.cumsum(words) - words
    for n in range(1, width):
        short = np.flatnonzero(words == n)
        if len(short):
            grams.append(ngram_hash(hashes[first[short][:, None] + np.arange(n)].ravel(), n)[::n])
            rows.append(short.astype(np.uint64))
    keys = np.sort(np.concatenate(rows) << np.uint64(52) | np.concatenate(grams) >> np.uint64(12))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & VALUE, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(words))


def set_ids(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint per set, 0 for an empty one."""
    total = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1))))
    end = np.cumsum(sizes)
    return np.where(sizes > 0, mix((total[end] - total[end - sizes]) ^ sizes.astype(np.uint64)), np.uint64(0))


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            values, sizes = row_shingles(data, offsets, width)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids(values, sizes).view(np.int64))],
                ["doc_id", "n_shingles", "set_id"])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_id long")


# Packed items sorted by set: per set its id, size and number of items; per item its value.
RUNS = "part int, source int, ids binary, sizes binary, runs binary, low binary, high binary"
RUN_NAMES = [c.split()[0] for c in RUNS.split(", ")]


def pack_runs(part: np.ndarray, source: int, ids: np.ndarray, sizes: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``RUNS`` from items that are ordered by set within each part."""
    order = np.argsort(part, kind="stable")
    part, ids, sizes, low, high = part[order], ids[order], sizes[order], low[order], high[order]
    cut = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
    for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(part)], strict=False):
        mine = ids[a:b]
        head = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
        columns = [mine[head], sizes[a:b][head], np.diff(np.append(head, b - a)).astype(np.uint32),
                   low[a:b], high[a:b]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(part[a])], pa.int32()), pa.array([source], pa.int32()),
             *(pa.array([c.tobytes()], pa.binary()) for c in columns)], RUN_NAMES)


def read_runs(batches: Iterator[pa.RecordBatch], high: type):
    """(source, set id, size, low, high) of all items in ``RUNS`` rows."""
    held = []
    for batch in batches:
        for _, source, ids, sizes, runs, low, top in zip(*(c for c in batch.columns), strict=True):
            runs = np.frombuffer(runs.as_buffer(), np.uint32)
            low = np.frombuffer(low.as_buffer(), np.uint32)
            held.append((np.full(len(low), source.as_py(), np.uint32),
                         np.repeat(np.frombuffer(ids.as_buffer(), np.uint64), runs),
                         np.repeat(np.frombuffer(sizes.as_buffer(), np.uint32), runs),
                         low, np.frombuffer(top.as_buffer(), high)))
    return [np.concatenate(c) for c in zip(*held, strict=True)] if held else None


def shared_ngrams(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_id, n, tokens, rare) of the sets that can be similar to another one.

    ``tokens`` are the set's n-grams that occur in other sets too, ``rare``
    those among which a similar set must have one.
    """
    n = parts(docs.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, size = [], set(), 0

        def flush():
            part, ids, sizes, values = (np.concatenate(c) for c in zip(*held, strict=True))
            yield from pack_runs(part, 0, ids, sizes, values.astype(np.uint32),
                                 (values >> np.uint64(32)).astype(np.uint16))

        for _, data, offsets in pieces(batches):
            values, sizes = row_shingles(data, offsets, width)
            ids = set_ids(values, sizes)
            new = np.zeros(len(ids), bool)  # copies met by the same task are sent once
            for i, x in enumerate(ids.tolist()):
                if x and x not in seen:
                    seen.add(x)
                    new[i] = True
            kept = np.repeat(new, sizes)
            values, sizes, ids = values[kept], sizes[new], ids[new]
            held.append((part_of(values << np.uint64(12), n), np.repeat(ids, sizes),
                         np.repeat(sizes.astype(np.uint32), sizes), values))
            size += values.nbytes
            if size > FLUSH_BYTES:
                yield from flush()
                held, seen, size = [], set(), 0
        if size:
            yield from flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []

        def noted():
            for batch in batches:
                part.append(batch.column(0)[0].as_py())
                yield batch

        items = read_runs(noted(), np.uint16)
        if items is None:
            return
        _, ids, sizes, low, high = items
        values = low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)
        order = np.argsort(values)
        values = values[order]
        same = values[1:] == values[:-1]
        often = np.append(same, False) | np.append(False, same)
        order, values = order[often], values[often]
        ids, sizes = ids[order], sizes[order]
        # The same set can come from several tasks: keep one of each (value, set).
        order = np.lexsort((ids, values))
        values, ids, sizes = values[order], ids[order], sizes[order]
        first = np.append(True, (values[1:] != values[:-1]) | (ids[1:] != ids[:-1])) if len(values) else []
        values, ids, sizes = values[first], ids[first], sizes[first]
        _, rank, found = np.unique(values, return_inverse=True, return_counts=True)
        kept = found[rank] > 1
        ids, sizes, rank = ids[kept], sizes[kept], rank[kept]
        found = np.minimum(found[rank], 255).astype(np.uint8)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        yield from pack_runs(part_of(mix(ids), n), part[0], ids, sizes[order],
                             rank[order].astype(np.uint32), found[order])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = read_runs(batches, np.uint8)
        if items is None:
            return
        source, ids, sizes, rank, found = items
        tokens = source.astype(np.int64) << 32 | rank
        order = np.lexsort((tokens, found, ids))
        ids, sizes, tokens = ids[order], sizes[order], tokens[order]
        head = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        count = np.diff(np.append(head, len(ids)))
        need = -(-sizes[head].astype(np.int64) * percent // 100)
        rows = []
        for a, k, t in zip(head.tolist(), count.tolist(), need.tolist(), strict=True):
            if k >= t:
                mine = tokens[a:a + k]
                rows.append((int(ids[a].view(np.int64)), int(sizes[a]), np.sort(mine).tobytes(), mine[:k - t + 1]))
            if len(rows) == 2000 or (rows and a == head[-1]):
                yield _rows(rows)
                rows = []
        if rows:
            yield _rows(rows)

    def _rows(rows):
        a, b, c, d = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.binary()),
                                           pa.array(d, pa.list_(pa.int64()))], ["set_id", "n", "tokens", "rare"])

    packed = docs.select("doc_id", "text").mapInArrow(spread, RUNS)
    return exchange(exchange(packed, count, RUNS), select, "set_id long, n long, tokens binary, rare array<long>")


class SignatureTree:
    """Links sets of sorted tokens whose Jaccard overlap reaches ``percent``.

    ``sizes`` are the sets' full sizes; tokens outside ``sets`` are known to
    be shared with no other set.
    """

    def __init__(self, sizes: np.ndarray, sets: list[np.ndarray], percent: int):
        order = np.argsort(sizes, kind="stable")
        self.order, self.percent = order, percent
        self.n, self.sets = sizes[order].astype(np.int64), [sets[i] for i in order]
        width = 1 << max(6, int(4 * max(map(len, sets)) - 1).bit_length())
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for i, s in enumerate(self.sets):
            place = mix(s.astype(np.uint64)) & np.uint64(width - 1)
            np.bitwise_or.at(self.bits[i], (place >> np.uint64(6)).astype(np.int64),
                             np.uint64(1) << (place & np.uint64(63)))
        # Tokens beyond the first on their bit: what an overlap can exceed the common bits by.
        self.slack = np.array([len(s) for s in self.sets]) - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.label = np.arange(len(sets))
        self.members = {i: [i] for i in range(len(sets))}
        # Levels of nodes from the leaves up: bitmap, slack, smallest and largest size, first set.
        self.levels = []
        step, bits, slack, low, high = LEAF, self.bits, self.slack, self.n, self.n
        while True:
            at = np.arange(0, len(low), LEAF if step == LEAF else FAN)
            bits, slack = np.bitwise_or.reduceat(bits, at), np.maximum.reduceat(slack, at)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((step, bits, slack, low, high))
            if len(at) == 1:
                break
            step *= FAN

    def needed(self, a, b):
        """Smallest overlap with which sets of sizes a and b are similar."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def link(self) -> np.ndarray:
        """Group number of every set, in the order given."""
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, i, j = todo.pop()
            step, bits, slack, low, high = self.levels[level]
            if i != j:
                common = int(np.bitwise_count(bits[i] & bits[j]).sum())
                most = min(slack[i] + common, slack[j] + common, high[i], high[j])
                if most < self.needed(low[i], low[j]) or 100 * high[i] < self.percent * low[j]:
                    continue
            one = self.label[i * step:(i + 1) * step]
            two = self.label[j * step:(j + 1) * step]
            if (one == one[0]).all() and (two == one[0]).all():
                continue
            if level == 0:
                self.compare(i * step, j * step, len(one), len(two))
                continue
            below = len(self.levels[level - 1][3])
            mine = range(i * FAN, min((i + 1) * FAN, below))
            # Popped in reverse: each node meets itself and its neighbours first.
            pairs = [(a, b) for a in mine for b in range(j * FAN, min((j + 1) * FAN, below)) if a <= b]
            todo += [(level - 1, a, b) for a, b in sorted(pairs, key=lambda p: p[0] - p[1])]
        out = np.empty(len(self.order), np.int64)
        out[self.order] = self.order[self.label]
        return out

    def compare(self, a: int, b: int, rows: int, columns: int) -> None:
        """Link the similar sets of two leaves."""
        common = np.bitwise_count(self.bits[a:a + rows, None] & self.bits[None, b:b + columns]).sum(
            axis=2, dtype=np.int64)
        need = self.needed(self.n[a:a + rows, None], self.n[None, b:b + columns])
        most = common + np.minimum(self.slack[a:a + rows, None], self.slack[None, b:b + columns])
        for x, y in zip(*((k + s).tolist() for k, s in zip(np.nonzero(most >= need), (a, b), strict=True)), strict=True):
            if x < y and self.label[x] != self.label[y] and \
                    len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True)) >= need[x - a, y - b]:
                keep, gone = sorted((self.label[x], self.label[y]), key=lambda g: -len(self.members[g]))
                moved = self.members.pop(gone)
                self.label[moved] = keep
                self.members[keep] += moved


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all sets that are linked with another one."""
    rare = sets.select("set_id", F.explode("rare").alias("token"))
    heads = rare.groupBy("token").agg(F.min("set_id").alias("head"), F.count("*").alias("k")).where("k > 1")
    near = connected_components(rare.join(heads, "token").select(F.col("set_id").alias("a"), F.col("head").alias("b")))
    inside = sets.drop("rare").join(near, F.col("set_id") == F.col("node")).drop("node")
    total = (F.octet_length("tokens") / 8).cast("long")
    chunks = (near.join(sets.select("set_id", total.alias("k")), F.col("set_id") == F.col("node"))
              .groupBy("component").agg(F.ceil(F.sum("k") / CHUNK_TOKENS).cast("int").alias("chunks")))
    # A set meets its own chunk and every other chunk of its neighbourhood once.
    mine, other = F.pmod(F.xxhash64("set_id"), "chunks").cast("int"), F.col("other")
    tasks = (inside.join(chunks, "component")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("component", F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j"),
                     "set_id", "n", "tokens"))

    def groups(batches: Iterator[pa.RecordBatch]):
        held, key = [], None
        for batch in batches:
            for *now, set_id, n, tokens in zip(*(batch.column(c).to_pylist() for c in range(5)), batch.column(5),
                                               strict=True):
                if held and now != key:
                    yield held
                    held = []
                key = now
                held.append((set_id, n, np.frombuffer(tokens.as_py(), np.int64)))
        if held:
            yield held

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for group in groups(batches):
            if len(group) > 1:
                ids, sizes, tokens = zip(*group, strict=True)
                label = SignatureTree(np.array(sizes), list(tokens), percent).link()
                a += ids
                b += [ids[k] for k in label.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    # Sorted by set as well: a task that runs again must give the same links.
    linked = (tasks.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "set_id")
              .mapInArrow(join, "a long, b long"))
    return connected_components(linked)


def similarity_classes(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked if 100 * intersection >= ``percent`` * union of their
    distinct ``width``-word n-grams (words split at ASCII white space, A-Z in
    lower case).  ``component_id`` is the smallest doc_id reachable by links.
    Null and blank texts have no n-grams and are linked with nothing.
    """
    bound_batches(docs.sparkSession)
    known = document_sets(docs, width).checkpoint()
    linked = similar_sets(shared_ngrams(docs, width, percent).checkpoint(), percent)
    known = (known.join(linked, F.col("set_id") == F.col("node"), "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class")))
    lowest = known.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("lowest"))
    return (known.join(lowest, "class", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")))
