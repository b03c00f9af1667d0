"""Ranked lexical search by dense matrix products.

Every query item is scored against every document.  Documents are first reduced
to the terms that the items use.  Tasks then lay out blocks of documents as
dense tiles (documents x terms of impacts) and multiply them with tiles of item
weights (terms x items), each compacted to the terms of its items.  Impacts and
weights are whole numbers; tiles are cut so that no partial sum reaches 2**53,
so float64 products are exact, and tiles are added up as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .arrays import LOWER, give_back_memory, running_hash, span_hash, text_runs, word_spans
from .exchange import bound_batches, stored

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATOR = np.ones(256, bool)
SEPARATOR[[*b"0123456789", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False

ITEM_BYTES = 4 << 20  # item text that one pass over the documents answers; its terms are broadcast
DOCUMENTS, TERMS, ITEMS = 512, 4096, 256  # sides of the tiles
EXACT = 2**53
IMPACT = 1_000_000  # no impact is higher


def term_counts(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray | None = None
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, terms per row, row, term, count): what each text holds of each term.

    ``term`` is a place in the sorted ``vocabulary`` of term hashes, and other
    terms count only towards the terms per row; without a vocabulary it is the
    hash itself.  Texts longer than a piece are counted run by run.
    """
    held: list[tuple] = []
    for rows, data, offsets, more in text_runs(batches, SEPARATOR):
        data = LOWER[data]
        start, end, per_row = word_spans(data, offsets, SEPARATOR)
        term = span_hash(running_hash(data), start, end)
        row = np.repeat(np.arange(rows.num_rows), per_row)
        if vocabulary is not None:
            place = np.minimum(np.searchsorted(vocabulary, term), max(len(vocabulary) - 1, 0))
            known = vocabulary[place] == term if len(vocabulary) else np.zeros(len(term), bool)
            row, term = row[known], place[known].astype(np.uint64)
        held.append((per_row, row, term, np.ones(len(row), np.int64)))
        if more:
            held = [_added(held)]
            continue
        yield rows, *_added(held)
        held = []


def _added(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of several runs of the same rows as one, by row and term."""
    per_row = np.sum([h[0] for h in held], axis=0)
    row, term, count = (np.concatenate([h[i] for h in held]) for i in (1, 2, 3))
    order = np.lexsort((term, row))
    row, term, count = row[order], term[order], count[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
    return per_row, row[first], term[first], np.add.reduceat(count, first) if len(first) else count


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, uses) of every item; equal rows count once, rows of one id are one item."""
    kind = items.schema["item_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, row, term, uses in term_counts(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(row)), pa.array(term.view(np.int64)),
                                              pa.array(uses)], ["item_id", "term", "uses"])

    return (items.select("item_id", "text").distinct().mapInArrow(count, f"item_id {kind}, term long, uses long")
            .groupBy("item_id", "term").agg(F.sum("uses").alias("uses")))


def document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): length of each document and its terms of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, n, row, term, uses in term_counts(batches, shared.value):
            ends = pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (term.astype(np.int32), uses)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(n, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def holders(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of the ``size`` terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "df"])

    rows = (found.select("terms").mapInArrow(count, "term long, df long")
            .groupBy("term").agg(F.sum("df").alias("df")).toPandas())
    out = np.zeros(size, np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["df"].to_numpy(np.int64)
    return out


def weight_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[tuple]:
    """(first item, items, terms, rows, columns, weights) of each tile, in sparse form.

    A tile covers up to ITEMS items and so many of their terms that no sum of
    its weights times an impact reaches EXACT.  A weight too large for any tile
    is spread over several.
    """
    most = (EXACT - 1) // IMPACT
    while (weight > most).any():
        over = weight > most
        item, term = np.append(item, item[over]), np.append(term, term[over])
        weight = np.append(np.where(over, most, weight), weight[over] - most)
    tiles = []
    for low in range(0, int(item.max(initial=-1)) + 1, ITEMS):
        mine = (item >= low) & (item < low + ITEMS)
        own, used, weights = item[mine] - low, term[mine], weight[mine]
        order = np.argsort(used, kind="stable")
        own, used, weights = own[order], used[order], weights[order]
        at = 0
        while at < len(used):
            terms = np.unique(used[at:])[:TERMS]
            to = int(np.searchsorted(used, terms[-1], side="right"))
            # The running total of each item must stay below the bound.
            sums, by = np.zeros(ITEMS), np.argsort(own[at:to], kind="stable")
            running = np.cumsum(weights[at:to][by].astype(np.float64))
            start = np.flatnonzero(np.append(True, np.diff(own[at:to][by]) > 0))
            running -= np.repeat(running[start] - weights[at:to][by][start], np.diff(np.append(start, to - at)))
            over = by[running > most]
            # Entries of one term and item never share a tile: their cell holds one weight.
            pairs = used[at:to] * ITEMS + own[at:to]
            _, first = np.unique(pairs, return_index=True)
            again = np.setdiff1d(np.arange(to - at), first)
            to = at + min([to - at, *over.tolist(), *again.tolist()])
            terms, rows = np.unique(used[at:to], return_inverse=True)
            tiles.append((low, int(min(ITEMS, item.max() + 1 - low)), terms, rows, own[at:to], weights[at:to]))
            at = to
    return tiles


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores, equal scores by ascending document."""
    order = np.lexsort((doc, -score, item))
    sorted_items = item[order]
    first = np.searchsorted(sorted_items, sorted_items)
    return order[np.arange(len(order)) - first < k]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents that match each item best.

    ``docs`` has doc_id (long) and text, ``items`` has item_id and text; other
    columns are ignored.  Rare terms weigh more, repeated ones ever less, and
    long documents need more of them.  Only scores above 0 are listed, equal
    scores by ascending doc_id.  Null and empty texts hold no term: such a
    document is never found and such an item finds nothing, nor do rows without
    an id.  Item text is answered in passes of about ITEM_BYTES, so what is
    broadcast has a fixed size.
    """
    bound_batches(docs.sparkSession)
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    out = [_search_pass(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number), k)
           for number in range(passes)]
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _search_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): at least the ``k`` best documents of each item, some per task."""
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    asked = item_terms(items).toArrow()
    ids = asked["item_id"].combine_chunks().dictionary_encode()
    vocabulary, term = np.unique(asked["term"].to_numpy().view(np.uint64), return_inverse=True)
    found = stored(document_terms(docs, vocabulary), "document-terms")
    total = found.where("n > 0").agg(F.count("*").alias("N"), F.sum("n").alias("L")).first()
    N, L = total["N"], total["L"] or 1
    weight = np.floor(1000 * np.log((2 * N + 2) / (2 * holders(found, len(vocabulary)) + 1))).astype(np.int64)
    item = ids.indices.to_numpy().astype(np.int64) if len(ids) else np.zeros(0, np.int64)
    tiles = weight_tiles(item, term.astype(np.int64), weight[term] * asked["uses"].to_numpy())
    shared = spark.sparkContext.broadcast((ids.dictionary, len(vocabulary), tiles))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, size, tiles = shared.value
        top = [np.zeros(0, np.int64)] * 3  # item, score, document
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(at, DOCUMENTS)
                n, doc = batch.column(1).to_numpy(), batch.column(0).to_numpy()
                lists = batch.column(2)
                row = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
                term = lists.flatten().to_numpy()
                tf = batch.column(3).flatten().to_numpy().astype(np.int64)
                slack = 8 * (25 + 75 * n * N // L)
                impact = (1_000_000_000 * tf // (1000 * tf + slack[row])).astype(np.float64)
                sums: dict[int, np.ndarray] = {}
                for low, width, terms, rows, columns, weights in tiles:
                    place = np.full(size, -1)
                    place[terms] = np.arange(len(terms))
                    column = place[term]
                    here = column >= 0
                    left = np.zeros((len(n), len(terms)))
                    left[row[here], column[here]] = impact[here]
                    right = np.zeros((len(terms), width))
                    right[rows, columns] = weights
                    part = (left @ right).astype(np.int64)
                    sums[low] = sums[low] + part if low in sums else part
                for low, scores in sums.items():
                    # Whatever ties with the k-th score stays until the documents decide.
                    least = np.partition(scores, len(n) - k, axis=0)[len(n) - k] if len(n) > k else 1
                    r, c = np.nonzero((scores >= least) & (scores > 0))
                    top = [np.append(a, b) for a, b in zip(top, (c + low, scores[r, c], doc[r]), strict=True)]
                keep = best(*top, k)
                top = [x[keep] for x in top]
        yield pa.RecordBatch.from_arrays([names.take(pa.array(top[0])), pa.array(top[2]), pa.array(top[1])],
                                         ["item_id", "doc_id", "score"])
        give_back_memory()

    return (found.where("size(terms) > 0").select("doc_id", "n", "terms", "counts")
            .mapInArrow(score, f"item_id {kind}, doc_id long, score long"))
