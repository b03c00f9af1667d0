"""Near-duplicate embeddings by search in a flat neighbour graph.

Vectors of one label are dealt to the shards of their nearest cluster centres;
those near a border go to the shards on both sides.  Every shard links each of
its vectors with a few neighbours, thinned so that edges lead off in different
directions, and the lists that a vector got in different shards are united.
Each vector then starts a walk from the middle of its shard towards itself and
spreads from what it found as long as neighbours are similar enough.  Cosines
are taken in double precision, so no link is wrong; how many are missed is
measured on a sample against all vectors, and borders are widened until few are.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .exchange import bound_batches, stored

ROWS = 4096  # vectors of a graph, at most about so many
CENTRES = 1024  # clusters at most; larger clusters are cut into several graphs each
SAMPLE = 32  # vectors per centre that the centres are fitted on
EDGES, LIST = 24, 64  # neighbours kept of each vector, candidates they are picked from
REACHED = 8  # edges that should lead to each vector
ALPHA = 1.2  # an edge goes if another one leads this much nearer to its end
WALK, STEP, BATCH = 32, 4, 256
COMPARED = 1 << 22  # numbers per side of the comparisons done at once
EXPANDED = 8192  # points whose neighbours are looked up at once
AUDITED = 2048  # vectors compared with all others to measure recall
RECALL = 0.99
KEY = ["label", "dims", "h1", "h2"]


def nearest(points: np.ndarray, lists: np.ndarray, start: int, asked: np.ndarray,
            width: int = WALK) -> tuple[np.ndarray, np.ndarray]:
    """(points, cosines) that a greedy walk from ``start`` finds nearest to each row of ``asked``.

    The walk looks at the neighbours of the best points not yet visited, and
    ends when it has visited all of the ``width`` best.
    """
    n = len(asked)
    ids, near = np.full((n, width), start), np.full((n, width), -2.0)
    near[:, 0] = asked @ points[start]
    left = np.zeros((n, width), bool)
    left[:, 0] = True
    seen = np.zeros((n, len(points)), bool)
    seen[:, start] = True
    while True:
        at = np.flatnonzero(left.any(axis=1))
        if not len(at):
            return ids, near
        rows = np.arange(len(at))[:, None]
        pick = np.argpartition(np.where(left[at], -near[at], 9), STEP - 1, axis=1)[:, :STEP]
        chosen = np.where(left[at][rows, pick], ids[at][rows, pick], start)
        left[at[:, None], pick] = False
        new = np.sort(lists[chosen].reshape(len(at), -1), axis=1)
        fresh = ~seen[at[:, None], new]
        fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
        r, c = np.nonzero(fresh)
        seen[at[r], new[r, c]] = True
        cosines = np.full(new.shape, -2.0)
        cosines[r, c] = np.einsum("ij,ij->i", asked[at[r]], points[new[r, c]])
        all_ids, all_near = np.append(ids[at], new, axis=1), np.append(near[at], cosines, axis=1)
        all_left = np.append(left[at], fresh, axis=1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        ids[at], near[at], left[at] = all_ids[rows, best], all_near[rows, best], all_left[rows, best]


def thinned(points: np.ndarray, of: np.ndarray, ids: np.ndarray, near: np.ndarray) -> np.ndarray:
    """EDGES neighbours of each point in ``of`` from candidates ``ids``; free places repeat the point itself.

    The nearest candidate stays and removes those that lie much nearer to it
    than to the point, and so on.  Candidates with cosine -2 don't count.
    """
    order = np.argsort(-near, axis=1)[:, :LIST]
    rows = np.arange(len(of))[:, None]
    ids, near = ids[rows, order], near[rows, order]
    vectors = points[ids]
    between = 2 - 2 * vectors @ vectors.transpose(0, 2, 1)  # squared distances
    alive = (near > -2) & (ids != of[:, None])
    out = np.repeat(of[:, None], EDGES, axis=1)
    line = rows[:, 0]
    for k in range(EDGES):
        first = np.argmax(alive, axis=1)
        some = alive[line, first]
        if not some.any():
            break
        out[some, k] = ids[line, first][some]
        alive &= ALPHA**2 * between[line, first] > 2 - 2 * near
        alive[line, first] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first edge of each point and the number of edges, ends) of a graph over unit vectors.

    Points join in batches: each finds its neighbours by a walk through the
    graph so far, and among those that join with it.  Thinning can leave a
    point that hardly any edge leads to; in the end its neighbours lead back to it.
    """
    n = len(points)
    start = int(np.argmax(points @ points.mean(axis=0)))
    lists = np.repeat(np.arange(n)[:, None], EDGES, axis=1)
    order = np.random.Generator(np.random.PCG64(n)).permutation(n)
    order = np.append(start, order[order != start])
    for at in range(0, n, BATCH):
        new = order[at:at + BATCH]
        ids, near = nearest(points, lists, start, points[new])
        mates = points[new] @ points[new].T
        ids, near = np.append(ids, np.repeat(new[None], len(new), axis=0), axis=1), np.append(near, mates, axis=1)
        lists[new] = thinned(points, new, ids, near)
        # Edges also lead back; a list that overflows is thinned again.
        tail, head = np.repeat(new, EDGES), lists[new].ravel()
        tail, head = tail[tail != head], head[tail != head]
        by = np.argsort(head, kind="stable")
        tail, head = tail[by], head[by]
        ends, first, count = np.unique(head, return_index=True, return_counts=True)
        place = np.arange(len(head)) - np.repeat(first, count)
        more = np.full((len(ends), min(int(count.max(initial=0)), BATCH)), -1)
        more[np.repeat(np.arange(len(ends)), count), place] = tail
        for i in range(0, len(ends), BATCH):
            of = ends[i:i + BATCH]
            ids = np.append(lists[of], more[i:i + BATCH], axis=1)
            near = np.einsum("ijk,ik->ij", points[ids], points[of])
            near[(ids < 0) | (ids == of[:, None])] = -2
            ids = np.maximum(ids, 0)
            twice = np.argsort(ids, axis=1, kind="stable")
            rows = np.arange(len(of))[:, None]
            again = np.zeros(ids.shape, bool)
            again[rows, twice[:, 1:]] = ids[rows, twice[:, 1:]] == ids[rows, twice[:, :-1]]
            near[again] = -2
            lists[of] = thinned(points, of, ids, near)
    pairs = np.repeat(np.arange(n), EDGES) * n + lists.ravel()
    pairs = pairs[pairs // n != pairs % n]
    alone = np.flatnonzero(np.bincount(pairs % n, minlength=n) < REACHED)
    pairs = np.unique(np.append(pairs, (lists[alone] * n + alone[:, None])[lists[alone] != alone[:, None]]))
    return np.searchsorted(pairs // n, np.arange(n + 1)), pairs % n


def within(points: np.ndarray, lists: tuple[np.ndarray, np.ndarray], start: int, asked: np.ndarray, own: np.ndarray,
           least: float) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``asked``, point) of the pairs with a cosine of ``least`` or more that a search finds.

    It starts from the nearest points of a walk, and from the asked vector's
    own place (``own``, -1: none), and goes on from every point in range.
    ``lists`` is a graph as ``build_graph`` gives it.
    """
    first, ends = lists
    place = np.arange(len(ends)) - np.repeat(first[:-1], np.diff(first))
    table = np.repeat(np.arange(len(points))[:, None], 2 * EDGES, axis=1)  # as much of it as a walk needs
    short = place < 2 * EDGES
    table[np.repeat(np.arange(len(points)), np.diff(first))[short], place[short]] = ends[short]
    ids, near = nearest(points, table, start, asked)
    r, c = np.nonzero(near >= least)
    waiting = [(np.append(r, np.flatnonzero(own >= 0)), np.append(ids[r, c], own[own >= 0]))]
    seen = np.zeros((len(asked), len(points)), bool)
    most, found = max(1, COMPARED // points.shape[1]), []
    while waiting:
        r, p = waiting.pop()
        if len(r) > most:
            waiting.append((r[most:], p[most:]))
            r, p = r[:most], p[:most]
        new = ~seen[r, p]
        pairs = np.unique(r[new] * len(points) + p[new])
        r, p = pairs // len(points), pairs % len(points)
        seen[r, p] = True
        good = np.einsum("ij,ij->i", asked[r], points[p]) >= least
        r, p = r[good], p[good]
        found.append((r, p))
        for i in range(0, len(r), EXPANDED):
            start, count = first[p[i:i + EXPANDED]], np.diff(first)[p[i:i + EXPANDED]]
            near_r = np.repeat(r[i:i + EXPANDED], count)
            near_p = ends[np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())]
            new = ~seen[near_r, near_p]
            if new.any():
                waiting.append((near_r[new], near_p[new]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def joined(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (the smallest member of each one's group) after linking ``a`` with ``b``."""
    while True:
        x, y = group[a], group[b]
        if (x == y).all():
            return group
        low = np.minimum(x, y)
        np.minimum.at(group, x, low)
        np.minimum.at(group, y, low)
        while (group != group[group]).any():
            group = group[group]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def keyed(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, label, dims, h1, h2, v, norm): rows with a key for each different vector, null if it can't be compared."""
    number = F.transform(column, lambda c: c.cast("double"))
    norm = F.sqrt(F.aggregate(number, F.lit(0.0), lambda a, c: a + c * c))
    sound = (F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
             & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (norm > 0) & (norm < float("inf")))
    return vectors.select("vec_id", "label", F.size(column).alias("dims"),
                          F.when(sound, F.xxhash64(column)).alias("h1"),
                          F.when(sound, F.xxhash64(F.lit(1), column)).alias("h2"), number.alias("v"), norm.alias("norm"))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Each different vector of a label: its smallest ``id``, number of ``copies`` and direction ``v``."""
    return (rows.where("h1 is not null").groupBy(*KEY)
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min_by("v", "vec_id").alias("v"),
                 F.min_by("norm", "vec_id").alias("norm"))
            .withColumn("v", F.transform("v", lambda c: c / F.col("norm"))).drop("norm"))


def centres(kinds: DataFrame) -> dict[int, np.ndarray]:
    """Cluster centres for each number of dimensions, fitted on about SAMPLE vectors per centre."""
    out = {}
    sizes = (kinds.groupBy("dims", "label").count().groupBy("dims")
             .agg(F.max("count").alias("most"), F.sum("count").alias("all")).collect())
    for dims, most, every in sizes:
        k = min(CENTRES, -(-most // (ROWS // 2)))
        share = SAMPLE * k / every
        place = F.xxhash64("id").bitwiseAND((1 << 30) - 1) / float(1 << 30)
        sample = _matrix(kinds.where((F.col("dims") == dims) & (place < share)).select("v").toArrow()["v"])
        k = min(k, len(sample))
        found = sample[:k] if k > 1 else np.zeros((1, dims))
        for _ in range(8 if k > 1 else 0):
            home = np.argmax(sample @ found.T, axis=1)
            sums = np.zeros_like(found)
            np.add.at(sums, home, sample)
            norm = np.linalg.norm(sums, axis=1)[:, None]
            found = np.where(norm > 0, sums / np.where(norm > 0, norm, 1), found)
        out[dims] = found
    return out


def placed(kinds: DataFrame, by_dims: dict[int, np.ndarray], radius: float, spread: float) -> DataFrame:
    """``kinds`` once for each shard it belongs to, with ``shard`` and ``home`` (whether it is the nearest).

    Similar vectors are at most ``radius`` apart, but hardly so in one given
    direction.  A vector also belongs to the shards whose border is nearer than
    ``spread`` times the radius's mean share of one dimension.
    """
    shared = kinds.sparkSession.sparkContext.broadcast(by_dims)

    @F.arrow_udf("array<int>")
    def shards(dims: pa.Array, vectors: pa.Array) -> pa.Array:
        out = [[]] * len(dims)
        for size in dims.unique().to_pylist():
            mine = np.flatnonzero(dims.to_numpy() == size)
            centre = shared.value[size]
            near = _matrix(vectors.take(pa.array(mine))) @ centre.T
            home = np.argmax(near, axis=1)
            border = radius * min(1, spread / size**0.5)
            apart = np.sqrt(np.maximum(2 - 2 * centre @ centre.T, 1e-12))[home]
            gap = (near[np.arange(len(mine)), home][:, None] - near) / apart
            for i, (h, g) in enumerate(zip(home.tolist(), gap, strict=True)):
                out[mine[i]] = [h, *(c for c in np.flatnonzero(g <= border).tolist() if c != h)]
        return pa.array(out, pa.list_(pa.int32()))

    return (kinds.select("label", "dims", "id", "copies", "v", F.posexplode(shards("dims", "v")).alias("rank", "shard"))
            .withColumn("home", F.col("rank") == 0).drop("rank"))


def linked(kinds: DataFrame, by_dims: dict[int, np.ndarray], spread: float, least: float) -> DataFrame:
    """(a, b, links): how many vectors each one is linked with (a = b), and pairs that connect the groups."""
    shard = ["label", "dims", "shard"]
    rows = stored(placed(kinds, by_dims, (2 - 2 * least) ** 0.5, spread), "placed-vectors")
    parts = rows.groupBy(*shard).agg(F.ceil(F.count("*") / ROWS).cast("int").alias("parts"))
    rows = rows.join(parts, shard).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def graph(members: pa.Table) -> pa.Table:
        ids = members["id"].to_numpy()
        first, ends = build_graph(_matrix(members["v"]))
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids[ends]))})

    graphs = (rows.select(*shard, "part", "id", "v").groupBy(*shard, "part")
              .applyInArrow(graph, "id long, near array<long>")
              .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def search(members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        role, ids = members["role"].to_numpy(zero_copy_only=False), members["id"].to_numpy()
        here = np.flatnonzero(role & 1)
        asking = np.flatnonzero((role & 2) > 0)
        if not len(here):
            return pa.table({"a": ids, "b": ids, "links": np.zeros(len(ids), np.int64)})
        vectors, copies = _matrix(members["v"]), members["copies"].to_numpy()
        points, names = vectors[here], ids[here]
        near = members["near"].combine_chunks().take(pa.array(here))
        ends = near.flatten().to_numpy()
        place = np.minimum(np.searchsorted(names, ends), len(names) - 1)
        inside = names[place] == ends
        owner = np.repeat(np.arange(len(names)), near.value_lengths().to_numpy())[inside]
        lists = np.searchsorted(owner, np.arange(len(names) + 1)), place[inside]
        start = int(np.argmax(points @ points.mean(axis=0)))
        own = np.full(len(ids), -1)
        own[here] = np.arange(len(here))
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for at in range(0, len(asking), BATCH):
            mine = asking[at:at + BATCH]
            r, p = within(points, lists, start, vectors[mine], own[mine], least)
            np.add.at(links, mine[r], copies[here[p]])
            group = joined(group, mine[r], here[p])
        tied = np.flatnonzero(group != np.arange(len(ids)))
        return pa.table({"a": np.append(ids[asking], ids[tied]), "b": np.append(ids[asking], ids[group[tied]]),
                         "links": np.append(links[asking], np.zeros(len(tied), np.int64))})

    # Every part of a shard is searched for every part's vectors: role 1 is searched, 2 asks.
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    asks = F.when(F.col("home"), F.transform(every, lambda o: F.struct(F.col("part").alias("x"), o.alias("y"))))
    held = F.transform(every, lambda o: F.struct(o.alias("x"), F.col("part").alias("y")))
    cell = F.explode(F.array_union(held, F.coalesce(asks, F.array().cast("array<struct<x:int,y:int>>"))))
    return (rows.join(graphs, "id").withColumn("cell", cell)
            .select(*shard, "cell.x", "cell.y", "id", "copies", "v", "near",
                    ((F.col("cell.y") == F.col("part")).cast("int")
                     + F.when(F.col("home") & (F.col("cell.x") == F.col("part")), 2).otherwise(0)).alias("role"))
            .groupBy(*shard, "x", "y").applyInArrow(search, "a long, b long, links long"))


def audit(kinds: DataFrame, found: DataFrame, least: float) -> float:
    """Share of the links of about AUDITED vectors that ``found`` holds, by comparing them with all vectors."""
    place = F.xxhash64("id", F.lit("audit")).bitwiseAND((1 << 30) - 1) / float(1 << 30)
    kinds = kinds.select("id", "copies", "v", F.xxhash64("label", "dims").alias("kind"))
    asked = kinds.where(place < AUDITED / max(kinds.count(), 1)).toArrow()
    kind, ids = asked["kind"].to_numpy(), asked["id"].to_numpy()
    shared = kinds.sparkSession.sparkContext.broadcast(
        {k: (ids[kind == k], _matrix(asked["v"].filter(pa.array(kind == k)))) for k in np.unique(kind)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros(len(ids), np.int64) for k, (ids, _) in shared.value.items()}
        for batch in batches:
            kind = batch.column(3).to_numpy()
            for k in np.unique(kind):
                if k in total:
                    mine, (ids, sample) = batch.filter(pa.array(kind == k)), shared.value[k]
                    near = sample @ _matrix(mine.column(2)).T >= least
                    near &= ids[:, None] != mine.column(0).to_numpy()
                    total[k] += near @ mine.column(1).to_numpy()
        for k, (ids, _) in shared.value.items():
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[k])], ["id", "true"])

    true = kinds.mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    held = true.join(found, "id").join(kinds.select("id", "copies"), "id")
    row = held.agg(F.sum(F.least("true", F.col("links") - F.col("copies"))), F.sum("true")).first()
    return row[0] / row[1] if row[1] else 1.0


def similar_vectors(vectors: DataFrame, column: str, least: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, audited_recall) of every row of ``vectors`` (vec_id, label, ``column``).

    Vectors of one label are linked if their cosine is ``least`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable by links, itself included.  Null, empty and
    zero vectors, those with null or non-finite numbers and those without a
    label are linked with nothing, nor are vectors of different lengths.
    ``vec_id`` (long) must be unique.  Copies count as links, but are searched
    for once.  Nothing is linked wrongly; ``audited_recall`` is the share of
    links found among those of a sample, and is the same for all rows.
    """
    bound_batches(vectors.sparkSession)
    rows = keyed(vectors, column)
    kinds = stored(distinct_vectors(rows), "distinct-vectors")
    by_dims, spread = centres(kinds), 2.0
    while True:
        found = stored(linked(kinds, by_dims, spread, least), "vector-links")
        links = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        recall = audit(kinds, links, least)
        if recall >= RECALL or spread**2 >= max(by_dims, default=0):
            break
        spread *= 2
    if recall < RECALL:
        logging.getLogger(__name__).warning("%.1f %% of the links between vectors were found", 100 * recall)
    groups = connected_components(found.where("a != b").select("a", "b"))
    results = (kinds.select(*KEY, "id").join(links, "id", "left")
               .join(groups, F.col("id") == F.col("node"), "left")
               .select(*KEY, "links", F.coalesce("component", "id").alias("component")))
    return (rows.select("vec_id", *KEY).join(results, KEY, "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"), F.lit(recall).alias("audited_recall")))
