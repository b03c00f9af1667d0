"""A distributed positional index of a corpus, and exact phrase and proximity search in it.

The index has one posting (doc_id, pos, term) per word occurrence that the
searched phrases can need.  A phrase is looked up from its rarest term: that
term's postings, shifted by its offset in the phrase, are the candidate
starts, and the shifted postings of the other terms are intersected with them.
Only DataFrame operations are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .exchange import stored

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Tables of at most so many short rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def index_words(text: Column) -> Column:
    """Words of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(low, BREAKS), lambda w: w != "")


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it is counted to have at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def phrases_of(items: DataFrame, width: int) -> DataFrame:
    """(phrase, item_id) for every run of ``width`` words in ``items`` (item_id, text).

    An item of fewer words, but not none, is one phrase.  ``phrase`` is the array of words.
    """
    words = items.select("item_id", index_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.lit(0), F.size("words") - width)
    return (words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("i"))
            .select(F.slice("words", F.col("i") + 1, width).alias("phrase"), "item_id").distinct())


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Store and return the postings (doc_id, pos, term) of ``terms`` (term) in ``docs`` (doc_id, text)."""
    return stored(
        (docs.select("doc_id", F.posexplode(index_words(F.col("text"))).alias("pos", "term"))
         .join(small(terms.select("term").distinct()), "term")
         .select("doc_id", "pos", F.xxhash64("term").alias("term"))), "phrase-index")


def _terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(id, n, offset, term, seed) of the phrases whose every term is in the index; ``seed``
    marks the rarest term of each."""
    counts = index.groupBy("term").count()
    terms = (phrases.select("id", F.size("phrase").alias("n"), F.posexplode("phrase").alias("offset", "word"))
             .withColumn("term", F.xxhash64("word")).drop("word").join(counts, "term", "left"))
    whole = terms.groupBy("id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset"))
                                    .alias("rarest")).where("rarest.count > 0")
    return terms.join(whole, "id").select("id", "n", "offset", "term",
                                          (F.col("offset") == F.col("rarest.offset")).alias("seed"))


def find_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(id, doc_id, start, n): every place where a phrase (id, phrase) occurs, word for word."""
    terms = _terms_by_rarity(index, phrases).checkpoint()
    starts = (index.join(small(terms.where("seed").drop("seed")), "term")
              .select("id", "doc_id", (F.col("pos") - F.col("offset")).alias("start"), "n")
              .where("start >= 0").checkpoint())
    rest = (starts.join(small(terms.where(~F.col("seed")).select("id", "offset", "term")), "id")
            .select("id", "doc_id", "start", "n", (F.col("start") + F.col("offset")).alias("pos"), "term"))
    near = index.join(small(starts.select("doc_id").distinct()), "doc_id", "left_semi")
    met = (near.join(rest, ["doc_id", "pos", "term"])
           .groupBy("id", "doc_id", "start", "n").count().where("count = n - 1").drop("count"))
    return met.unionByName(starts.where("n = 1"))


def find_near(index: DataFrame, phrases: DataFrame, distance: int) -> DataFrame:
    """(id, doc_id, pos): places of a phrase's rarest term that have all its other terms within
    ``distance`` words, in any order."""
    terms = _terms_by_rarity(index, phrases).checkpoint()
    slot = lambda pos: F.floor(pos / distance)
    seeds = (index.join(small(terms.where("seed").select("id", "term")), "term")
             .select("id", "doc_id", F.col("pos").alias("at")))
    others = terms.where(~F.col("seed")).select("id", "term").distinct()
    wanted = others.groupBy("id").agg(F.count("*").alias("wanted"))
    asked = seeds.join(others, "id").withColumn(
        "slot", F.explode(F.array(*(slot(F.col("at")) + i for i in (-1, 0, 1)))))
    met = (index.withColumn("slot", slot(F.col("pos"))).join(asked, ["doc_id", "slot", "term"])
           .where((F.abs(F.col("pos") - F.col("at")) <= distance) & (F.col("pos") != F.col("at")))
           .groupBy("id", "doc_id", "at").agg(F.count_distinct("term").alias("met")))
    alone = seeds.join(wanted, "id", "left_anti").select("id", "doc_id", "at")
    return (met.join(wanted, "id").where("met = wanted").select("id", "doc_id", "at")
            .unionByName(alone).withColumnRenamed("at", "pos"))


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document is text of ``items``: one row per document.

    ``docs`` has doc_id and text, ``items`` item_id and text.  A word is hit if
    it lies in an occurrence of ``width`` consecutive words of an item.
    Returns doc_id, n_words, n_hit and item_ids, the sorted ids (as strings)
    of the items found.  Null texts have no words; items without an id are
    searched but not listed.
    """
    found = phrases_of(items, width).withColumn("id", F.xxhash64("phrase")).checkpoint()
    phrases = found.select("id", "phrase").distinct()
    index = build_index(docs, phrases.select(F.explode("phrase").alias("term")))
    places = find_phrases(index, phrases).checkpoint()
    # Each place adds the words that no earlier place of the document covers.
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n")
    hits = (places.groupBy("doc_id", "start").agg(F.max("n").alias("n"))
            .withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "covered")))
                                   .cast("long").alias("n_hit")))
    named = (places.select("id", "doc_id").distinct().join(small(found.select("id", "item_id")), "id")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    sizes = docs.select("doc_id", F.size(index_words(F.col("text"))).cast("long").alias("n_words"))
    return (sizes.join(hits.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
