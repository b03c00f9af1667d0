"""The text operators applied to the stored tables: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    embedding_graph,
    jaccard_join,
    language_id,
    language_model,
    lexical_search,
    phrase_index,
    quality_classifier,
    quality_rules,
    repeated_text,
    source_mixing,
    token_counts,
    whitening,
)

TOKEN_LIMIT = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it.

    A document under 50 words, or with more than half of its words in
    repeated three-word windows, fails at once; the rule table judges the rest.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return (quality_rules.with_text_measures(docs)
            .select("doc_id", *(m[c].alias(c) for c in
                                ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                    failed.alias("base_failed"),
                    (~failed & quality_rules.compile_rules(lang="lang")).alias("kept")))


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokens = token_counts.token_count(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def _fold(folds: int):
    """A stable fold number for each doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(_fold(4) != 2))
    return (language_id.predict_languages(docs, model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the corpus in which small sources weigh more, none repeated over four times."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return source_mixing.mix_sources(docs, repeats=4.0).drop("text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of the benchmark, and from which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = phrase_index.contamination(docs, table(spark, folder, "benchmark"), width=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: five-word shingles, overlap of 80 % or more."""
    return jaccard_join.similarity_classes(table(spark, folder, "documents"), width=5, percent=80)


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that are labelled good and not toxic."""
    return (table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
            .select("doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that are labelled toxic."""
    return table(spark, folder, "labels").where("toxic = 1").select("doc_id")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and toxicity of every document under models of labelled text, and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality_classifier.classify(docs, trusted_documents(spark, folder),
                                       toxic_ids=toxic_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that occur more than once."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (repeated_text.remove_repeats(docs, length=400)
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def document_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document under a model of the corpus; one fold of five is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scores = language_model.score_documents(docs, _fold(5) != 1)
    return scores.select("doc_id", (_fold(5) == 1).alias("held_out"), *scores.columns[1:])


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see where its answers may stem from."""
    return (lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the corpus's eight main directions, each scaled to variance 1.

    Numbers are first brought to a grid of 1/1024, so that distances from the
    mean (``deviation``, times the number of vectors, squared) are exact; one
    too large for a long is null.
    """
    rows = table(spark, folder, "embeddings").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"),
        F.coalesce(F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False)).alias("fine"))
    rows, found = whitening.whiten(rows.where("fine"), "x")
    if found is None:
        size, n, sums, values = 0, 0, [], []
    else:
        values = sorted(found.values, reverse=True)[:8]
        size, n, sums = len(values), found.n, found.sums.astype(int).tolist()
    error = whitening.identity_error(rows, size)
    apart = F.transform(F.arrays_zip("x", F.lit(sums).cast("array<long>").alias("s")),
                        lambda p: (p["x"] * n - p["s"]).cast("decimal(18,0)"))
    squares = F.transform(apart, lambda d: d * d)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"),
                            lambda a, b: (a + b).cast("decimal(38,0)")).try_cast("long")
    share = F.lit([float(v / found.values.sum()) for v in values] if values else []).cast("array<double>")
    return (rows.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), deviation.alias("deviation"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding among those of its label: cosine of 0.98 or more."""
    rows = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    return (embedding_graph.similar_vectors(rows, "embedding", least=0.98)
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"),
                    "audited_recall"))
