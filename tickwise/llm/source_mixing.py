"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(every source alike) and 1 (as stored).  The exponent is bisected until the
weights reach a target entropy, or until no source is repeated more often than
allowed.  Each source then enters whole passes over its documents and one
partial pass, every pass in an order of its own, interleaved so that each
block of the result holds the sources in their target proportions.

No window, task or collected result ever holds a source's documents: the
partial pass is a threshold on a random draw, found by narrowing its range
with a bounded number of slots per source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

GRID = 16  # exponents tried per pass over the source table
SLOTS = 1024  # slots per source and narrowing step
STEPS = 3
DRAWS = SLOTS**STEPS


def word_tokens(text: Column) -> Column:
    """Words of a text, as a measure of its length in tokens."""
    return F.size(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"),
                           lambda w: w != "")).cast("long")


def mixing_exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None,
                    budget: float = 1.0) -> float:
    """The largest exponent that reaches ``entropy`` (0 to 1, of the highest possible), or
    the smallest that keeps every source within ``repeats`` passes.

    The latter fails with a ValueError if ``budget`` exceeds ``repeats``, as no
    weights can then meet the limit.  ``shares`` has one row per source with its ``share`` of all tokens;
    ``budget`` is the size of the mix as a multiple of the corpus.  Every
    bisection step tries several exponents in one aggregation, so the table
    of sources stays distributed.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    if repeats is not None and budget > repeats:
        raise ValueError(f"no weights make a mix of {budget} times the corpus with {repeats} repeats or fewer")
    low, high = 0.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * i / GRID for i in range(GRID + 1)]
        aggregates = []
        for i, a in enumerate(tried):
            weight = F.pow("share", F.lit(a))
            aggregates += [F.sum(weight).alias(f"z{i}"), F.sum(weight * F.log("share")).alias(f"l{i}"),
                           F.max(F.pow("share", F.lit(a - 1))).alias(f"r{i}")]
        row = shares.agg(F.count("*").alias("n"), *aggregates).first()
        if not row["n"] or row["n"] == 1:
            return 1.0
        if entropy is not None:
            good = [(math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"]) / math.log(row["n"]) >= entropy
                    for i, a in enumerate(tried)]
            if good[-1]:
                return high
            best = max((i for i, ok in enumerate(good) if ok), default=0)
            low, high = tried[best], tried[best + 1]
        else:
            good = [budget * row[f"r{i}"] / row[f"z{i}"] <= repeats for i in range(GRID + 1)]
            if good[0]:
                return low
            best = min((i for i, ok in enumerate(good) if ok), default=GRID)
            low, high = tried[best - 1], tried[best]
    return low if entropy is not None else high


def _draw(seed: int, *more: Column) -> Column:
    return F.xxhash64(F.lit(seed), *more).bitwiseAND(DRAWS - 1)


def pass_plan(sized: DataFrame, entropy: float | None, repeats: float | None,
              budget: float) -> DataFrame:
    """Per source: ``_passes`` (fractional), whole passes and the draw below which a document is
    in the partial pass.  ``sized`` has source, draw and tokens of every document."""
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("total")).where("total > 0")
    all_tokens = totals.agg(F.sum("total")).first()[0] or 1
    totals = totals.withColumn("share", F.col("total") / F.lit(all_tokens)).checkpoint()
    a = mixing_exponent(totals, entropy, repeats, budget)
    z = totals.agg(F.sum(F.pow("share", F.lit(a)))).first()[0] or 1.0
    plan = (totals.withColumn("_passes", F.lit(budget / z) * F.pow("share", F.lit(a - 1.0)))
            .withColumn("_whole", F.floor("_passes").cast("long"))
            .withColumn("_left", (F.col("_passes") - F.col("_whole")) * F.col("total"))
            .select(F.col("source").alias("_source"), "_passes", "_whole", "_left",
                    F.lit(0).cast("long").alias("_cut")))
    same = F.col("source").eqNullSafe(F.col("_source"))
    width = DRAWS
    for _ in range(STEPS):
        # The cut lies inside [cut, cut + width): sum the tokens of its slots
        # and move on to the slot in which the running total passes what is left.
        width //= SLOTS
        slot = F.floor((F.col("draw") - F.col("_cut")) / width).cast("long")
        slots = (sized.join(plan, same).withColumn("slot", slot)
                 .where((F.col("slot") >= 0) & (F.col("slot") < SLOTS))
                 .groupBy("source", "slot").agg(F.sum("tokens").alias("tokens"), F.first("_left").alias("room")))
        before = Window.partitionBy("source").orderBy("slot")
        full = (slots.withColumn("upto", F.sum("tokens").over(before)).where("upto <= room")
                .groupBy("source").agg(F.max("slot").alias("last"), F.max("upto").alias("taken")))
        plan = (plan.join(full, same, "left")
                .select("_source", "_passes", "_whole",
                        (F.col("_left") - F.coalesce("taken", F.lit(0))).alias("_left"),
                        (F.col("_cut") + (F.coalesce("last", F.lit(-1)) + 1) * width).alias("_cut")).checkpoint())
    return plan


def mix_sources(docs: DataFrame, tokens: Column | None = None, entropy: float | None = None,
                repeats: float | None = None, budget: float = 1.0, blocks: int = 1024,
                seed: int = 17) -> DataFrame:
    """The documents of the mix: each row as often as its source's passes take it.

    ``docs`` has doc_id, text and source; a null source is a source of its
    own.  Adds ``n_tokens``, ``pass`` (from 0), ``block`` and ``place`` (0 to
    1), replacing columns of these names.  Reading by ``place`` gives the
    mixed order.  Documents without tokens are in no pass.
    """
    tokens = word_tokens(F.col("text")) if tokens is None else tokens
    docs = docs.drop("n_tokens", "pass", "block", "place").withColumn("n_tokens", tokens)
    sized = docs.select("source", F.col("n_tokens").alias("tokens"),
                        _draw(seed, F.col("doc_id")).alias("draw")).where("tokens > 0").checkpoint()
    plan = pass_plan(sized, entropy, repeats, budget)
    copies = F.col("_whole") + (_draw(seed, F.col("doc_id")) < F.col("_cut")).cast("long")
    out = (docs.where("n_tokens > 0").join(plan, F.col("source").eqNullSafe(F.col("_source")))
           .withColumn("_copies", copies).where("_copies > 0")
           .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))))
    # A partial pass fills the rest of the stretch that its share of a pass takes.
    length = F.least(F.lit(1.0), F.col("_passes") - F.col("pass"))
    out = out.withColumn("place", (F.col("pass") + length * _draw(seed + 1, F.col("doc_id"), F.col("pass"))
                                   / DRAWS) / F.col("_passes"))
    return (out.withColumn("block", F.floor(F.col("place") * blocks).cast("long"))
            .select(*docs.columns, "pass", "block", "place"))
