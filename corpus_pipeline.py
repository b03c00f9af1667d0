"""From raw documents to a training mix: five stages, each stored before the next one starts.

Every stage is a function of (spark, docs, folder) that returns a DataFrame;
``folder`` holds the tables that stages look things up in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import jaccard_join, phrase_index, quality_classifier, repeated_text, source_mixing
from tickwise.llm.queries import table, toxic_documents, trusted_documents
from tickwise.session import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that read unlike trusted text of their language or have toxic passages."""
    judged = quality_classifier.classify(docs, trusted_documents(spark, folder),
                                         toxic_ids=toxic_documents(spark, folder))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    groups = jaccard_join.similarity_classes(docs, width=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the 200-byte passages that occur more than once; a text with nothing left goes.

    Fifty words of plain text take 250 to 400 bytes, so a passage of that many
    words is found.  A cut can split a character; its remaining bytes are dropped.
    """
    cut = repeated_text.remove_repeats(docs, length=200, characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
            .where("n_removed = 0 or n_chars > 0").select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    found = phrase_index.contamination(docs, table(spark, folder, "benchmark"), width=10)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weight the sources towards equal shares, none repeated more than four times."""
    return source_mixing.mix_sources(docs, repeats=4.0)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mix."""
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = run_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
