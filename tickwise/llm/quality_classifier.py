"""Quality classification by perplexity under a model of trusted text.

An interpolated modified Kneser-Ney model over character n-grams is trained on
a bounded sample of trusted documents of each language.  Its counts are summed by Spark in
shards of n-gram codes.  Characters fall into 64 classes, so the probabilities
of all possible n-grams fit one table of fixed size, in which every n-gram of a
document is looked up.  A document is rejected if its perplexity is above the
limit of its language, a quantile over all trusted documents that did not train
the model.

A second model is trained on text known to be toxic.  A few insults hardly move
the mean of a long text, so the two models are compared passage by passage: a
document is also rejected if one of its passages is likelier under the toxic
model by more than trusted documents, kept out of training, reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import pieces
from .exchange import bound_batches, stored

ORDER, CLASSES = 4, 64
TRUSTED = 20_000  # documents of each language that a model is trained on, at most about so many
QUANTILE = 0.995
# A short text's perplexity varies by chance: judge each as if so many characters of
# typical text came with it.
ADDED_CHARS = 100
SLACK = 1.1  # a limit lies this factor above the quantile, so that clean text near it stays
PASSAGE = 24  # n-grams over which the two models are compared, about an insult and its surroundings
HELD_OUT = 0.2  # at least this share of the trusted documents trains no model, but sets the limits
# With fewer documents a language's own quantile says little: the spread of all languages counts too.
ENOUGH = 200
SCORED_BYTES = 1 << 18  # of text at once: scoring takes some 60 bytes of memory for each


def character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters by name but not case, most marks on their own."""
    table = np.full(256, 63, np.uint32)
    table[ord("a"):ord("z") + 1] = np.arange(26)
    table[ord("A"):ord("Z") + 1] = 26
    table[ord("0"):ord("9") + 1] = 27
    for number, char in enumerate(" \n.,;:!?'\"-()|&$%#*", 28):
        table[ord(char)] = number
    table[128:192] = 47 + np.arange(64) % 15
    table[192:256] = 62
    return table


CLASS = character_classes()


def ngram_codes(data: np.ndarray) -> np.ndarray:
    """Code of the n-gram that starts at each byte but the last ORDER - 1."""
    symbols, n = CLASS[data], max(0, len(data) - ORDER + 1)
    code = np.zeros(n, np.uint32)
    for i in range(ORDER):
        code = code * np.uint32(CLASSES) + symbols[i:i + n]
    return code


def _starts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 n-gram inside each row."""
    return offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - ORDER + 1)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(code, count) of all n-grams in ``docs`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in pieces(batches):
            inside = np.zeros(len(data) + 1, np.int32)
            first, last = _starts(offsets)
            np.add.at(inside, first, 1)
            np.add.at(inside, last, -1)
            codes = ngram_codes(data)
            codes, counts = np.unique(codes[np.cumsum(inside)[:len(codes)] > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), pa.array(counts, pa.int64())],
                                             ["code", "count"])

    return (docs.select("text").mapInArrow(count, "code long, count long")
            .groupBy("code").agg(F.sum("count").alias("count")))


def smoothed(codes: np.ndarray, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Interpolated modified Kneser-Ney probabilities of all CLASSES**order n-grams.

    Below the highest order, an n-gram counts once for every character seen
    before it.  Three discounts, for counts of one, two and more, come from
    the numbers of n-grams seen one to four times.
    """
    if order == 0:
        return np.full(1, 1 / CLASSES, np.float32)
    shorter, ahead = np.unique(codes % CLASSES ** (order - 1), return_counts=True)
    below = smoothed(shorter, ahead, order - 1)
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    discount = np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                       [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])[np.minimum(counts, 3)]
    context, contexts = codes // CLASSES, CLASSES ** (order - 1)
    total = np.bincount(context, counts, contexts)
    kept = np.bincount(context, discount, contexts)
    weight = np.where(total > 0, kept / np.maximum(total, 1), 1).astype(np.float32)
    rows = max(1, contexts // CLASSES)
    lower = below.reshape(rows, -1) if order > 1 else np.full((1, CLASSES), below[0], np.float32)
    table = (weight.reshape(-1, rows)[:, :, None] * lower[None]).reshape(-1)
    table[codes] += ((counts - discount) / total[context]).astype(np.float32)
    return table


def train(texts: DataFrame) -> np.ndarray:
    """Log-probability table of a model of ``texts`` (text): 32 MB, whatever the size of the corpus."""
    found = count_ngrams(texts).toPandas()
    table = smoothed(found["code"].to_numpy(np.int64), found["count"].to_numpy(np.int64))
    return np.log(table, out=table).astype(np.float16)


def perplexity(shared: Broadcast, text: str = "text") -> Column:
    """Column with the perplexity per character; null for texts shorter than an n-gram."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for _, data, offsets in pieces([pa.RecordBatch.from_arrays([column], ["text"])], limit=SCORED_BYTES):
                total = np.append(0, np.cumsum(shared.value[ngram_codes(data)], dtype=np.float64))
                first, last = _starts(offsets)
                n = last - first
                first, last = np.minimum(first, len(total) - 1), np.minimum(last, len(total) - 1)
                values = np.exp(-(total[last] - total[first]) / np.maximum(n, 1))
                out.append(pa.array(values, pa.float64(), mask=n == 0))
            yield pa.concat_arrays(out) if out else pa.array([], pa.float64())

    return score(F.col(text))


def toxicity(shared: Broadcast, text: str = "text") -> Column:
    """Column with the highest perplexity ratio, trusted to toxic model, of a passage; null for texts
    shorter than an n-gram.

    ``shared`` has the log ratio of the two models for every n-gram.  A text
    shorter than a passage counts as filled up with neutral n-grams.
    """

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for _, data, offsets in pieces([pa.RecordBatch.from_arrays([column], ["text"])], limit=SCORED_BYTES):
                total = np.append(0, np.cumsum(shared.value[ngram_codes(data)], dtype=np.float64))
                first, last = _starts(offsets)
                n = last - first
                values, filled = np.zeros(len(n)), n > 0
                if filled.any():
                    row_at = np.cumsum(n) - n
                    start = np.arange(n.sum()) + np.repeat(first - row_at, n)
                    gain = total[np.minimum(start + PASSAGE, np.repeat(last, n))] - total[start]
                    values[filled] = np.maximum.reduceat(gain, row_at[filled])
                out.append(pa.array(np.exp(values / PASSAGE), pa.float64(), mask=~filled))
            yield pa.concat_arrays(out) if out else pa.array([], pa.float64())

    return score(F.col(text))


def training_share(labelled: DataFrame, rows: int, most: float) -> DataFrame:
    """``labelled`` (doc_id, lang) with ``trains``: true for about ``rows`` documents of each language,
    picked by a hash of their id, and for no more than the share ``most``."""
    share = labelled.groupBy(F.col("lang").alias("of")).agg(F.least(F.lit(most), rows / F.count("*")).alias("share"))
    place = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)
    return (labelled.join(share, F.col("lang").eqNullSafe(F.col("of")))
            .select("doc_id", "lang", (place < F.col("share")).alias("trains")))


def language_limits(measured: DataFrame) -> tuple[DataFrame, dict]:
    """(lang, typical, limit, toxicity_limit) of each language, and the values of all languages together.

    ``measured`` has lang, n (bytes), perplexity, toxicity and trains of all trusted
    documents.  Those that trained the model only give the typical value of a
    language that has no others.
    """
    held_out = lambda c: F.when(~F.col("trains"), c)
    middle = F.coalesce(F.percentile_approx(held_out(F.col("perplexity")), 0.5, 10_000),
                        F.percentile_approx("perplexity", 0.5, 10_000))
    typical = measured.groupBy(F.col("lang").alias("of")).agg(middle.alias("typical"))
    value = steadied(F.col("perplexity"), F.col("n"), F.col("typical"))
    high = lambda c: F.percentile_approx(held_out(c), QUANTILE, 10_000)
    found = (measured.join(typical, F.col("lang").eqNullSafe(F.col("of")))
             .rollup("lang").agg(F.grouping("lang").alias("pooled"), F.count(held_out(F.lit(1))).alias("k"), middle.alias("typical"),
                                 high(value).alias("high"), high(value / F.col("typical")).alias("spread"),
                                 high(F.col("toxicity")).alias("toxicity")).checkpoint())
    every = found.where("pooled = 1").first()
    every = every.asDict() if every else dict.fromkeys(("typical", "high", "spread", "toxicity"))

    def wide(name: str) -> Column:
        return F.when(F.col("k") < ENOUGH, F.greatest(name, F.lit(every[name]))).otherwise(F.col(name))

    return (found.where("pooled = 0 and lang is not null")
            .select("lang", "typical", (F.col("typical") * wide("spread") * SLACK).alias("limit"),
                    (wide("toxicity") * SLACK).alias("toxicity_limit")),
            {"typical": every["typical"], "limit": every["high"] and every["high"] * SLACK,
             "toxicity_limit": every["toxicity"] and every["toxicity"] * SLACK})


def steadied(value: Column, n: Column, typical: Column) -> Column:
    """Perplexity of a text of ``n`` bytes and ADDED_CHARS typical ones."""
    return F.exp((F.log(value) * n + F.log(typical) * ADDED_CHARS) / (n + ADDED_CHARS))


def classify(docs: DataFrame, trusted_ids: DataFrame, sample: int = TRUSTED,
             toxic_ids: DataFrame | None = None) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, lang, ...), but for its text, with ``perplexity``, ``limit``,
    ``toxicity``, ``toxicity_limit`` and ``kept``.

    ``trusted_ids`` (doc_id) names documents known to be good, ``toxic_ids``
    documents known to be toxic; without these nothing is rejected as toxic
    and both toxicity columns are null.  A language without trusted documents,
    or a null one, is held to the limit of all trusted documents together.
    ``limit`` holds for the perplexity of the text and ADDED_CHARS typical
    characters.  A text too short for an n-gram is kept, a null or empty one
    is not.  Without trusted documents every text is kept.  Columns named like
    the results are replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.drop("perplexity", "limit", "toxicity", "toxicity_limit", "kept")

    def labelled(ids: DataFrame, most: float) -> DataFrame:
        known = docs.select("doc_id", "lang").join(ids.select("doc_id").distinct(), "doc_id")
        return training_share(known, sample, most).checkpoint()

    def model(known: DataFrame) -> np.ndarray:
        return train(docs.select("doc_id", "text").join(F.broadcast(known.where("trains").select("doc_id")), "doc_id"))

    trusted = labelled(trusted_ids, 1 - HELD_OUT)
    clean, toxic = model(trusted), F.lit(None).cast("double")
    shared = [spark.sparkContext.broadcast(clean)]
    if toxic_ids is not None and not (known := labelled(toxic_ids, 1)).isEmpty():
        shared.append(spark.sparkContext.broadcast(model(known) - clean))
        toxic = toxicity(shared[1])
    columns = [c for c in docs.columns if c != "text"]
    scored = stored(docs.select(*columns, F.coalesce(F.octet_length("text"), F.lit(0)).alias("_size"),
                                perplexity(shared[0]).alias("perplexity"), toxic.alias("toxicity")), "document-scores")
    for table in shared:  # later jobs need the memory
        table.destroy()
    measured = (scored.select("doc_id", F.col("_size").alias("n"), "perplexity", "toxicity")
                .join(trusted, "doc_id").where("perplexity is not null"))
    limits, every = language_limits(measured.drop("doc_id").checkpoint())
    own = limits.select(F.col("lang").alias("_lang"), *(F.col(c).alias(f"_{c}") for c in every))
    scored = scored.join(F.broadcast(own), F.col("lang") == F.col("_lang"), "left")
    typical, limit, toxicity_limit = (F.coalesce(f"_{c}", F.lit(v).cast("double")) for c, v in every.items())
    below = F.coalesce(steadied(F.col("perplexity"), F.col("_size"), typical) <= limit, F.lit(True))
    harmless = F.coalesce(F.col("toxicity") <= toxicity_limit, F.lit(True))
    return scored.select(*columns, "perplexity", limit.alias("limit"), "toxicity",
                         toxicity_limit.alias("toxicity_limit"), (below & harmless & (F.col("_size") > 0)).alias("kept"))
