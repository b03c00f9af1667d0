"""Language identification in two steps: the family, then the language within it.

Texts are described by hashed byte trigrams.  One-versus-one linear support
vector machines first vote for a language family, then others, trained only on
that family's languages, vote for the language.  Each pair is trained by its
own Spark task on a bounded sample; prediction adds up weights over a text's
trigrams, so it costs the same for every length and needs no histogram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import LOWER, pieces
from .exchange import bound_batches

FEATURES = 2048
SAMPLE = 400  # labelled texts per language, on average, that a model is trained on

# Families of common languages by ISO 639-1 code; any other code is its own family.
FAMILIES = {
    "germanic": "af da de en fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def family_of(lang: str) -> str:
    return FAMILY_OF.get(lang.lower(), lang)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Feature number of the trigram that starts at each byte but the last two."""
    low = LOWER[data].astype(np.uint32)
    mixed = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(21)).astype(np.int32)


@dataclass
class LanguageModel:
    """Weights of all pairs: (first, second) to one weight per feature."""

    langs: list[str]
    families: dict[tuple[str, str], np.ndarray]
    pairs: dict[tuple[str, str], np.ndarray]


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of each feature in every text, as packed floats."""
    for rows, data, offsets in pieces(batches):
        shares = []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            counts = np.bincount(trigrams(data[a:b]), minlength=FEATURES) if b - a > 2 else np.zeros(FEATURES)
            shares.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(shares, pa.binary())], ["lang", "shares"])


def train_pair(x: np.ndarray, y: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, accelerated descent)."""
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-4)
    x = x * scale
    step = 1 / (2 * np.linalg.norm(x, 2) ** 2 / len(x) + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        miss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (penalty * ahead - 2 * x.T @ (y * miss) / len(x))
        w, ahead = new, new + k / (k + 3) * (new - w)
    return (w * scale).astype(np.float32)


def fit_language_model(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on ``docs`` (text, lang), about ``sample`` texts of each language.

    Rows without a language are left out.  The sample is picked by a hash of
    the text, so it is the same on every run and at every partitioning.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    langs = sorted(counts)
    if not langs:
        return LanguageModel([], {}, {})
    problems = [("lang", a, b, lang, side) for a, b in combinations(langs, 2) if family_of(a) == family_of(b)
                for lang, side in ((a, 1.0), (b, -1.0))]
    problems += [("family", a, b, lang, 1.0 if family_of(lang) == a else -1.0)
                 for a, b in combinations(sorted({family_of(x) for x in langs}), 2)
                 for lang in langs if family_of(lang) in (a, b)]
    if not problems:
        return LanguageModel(langs, {}, {})
    spark = docs.sparkSession
    share = spark.createDataFrame([(x, sample / counts[x]) for x in langs], "lang string, share double")
    place = (F.xxhash64("text").bitwiseAND((1 << 30) - 1)) / float(1 << 30)
    picked = docs.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")
    tasks = spark.createDataFrame(problems, "kind string, a string, b string, lang string, side double")

    def fit(key, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack([np.frombuffer(s, np.float32) for s in rows["shares"]]).astype(np.float64)
        return pd.DataFrame([(*key, train_pair(x, rows["side"].to_numpy()).tobytes())],
                            columns=["kind", "a", "b", "weights"])

    fitted = (picked.mapInArrow(_shares, "lang string, shares binary").join(F.broadcast(tasks), "lang")
              .groupBy("kind", "a", "b").applyInPandas(fit, "kind string, a string, b string, weights binary"))
    found: dict[str, dict] = {"family": {}, "lang": {}}
    for r in fitted.collect():
        found[r["kind"]][r["a"], r["b"]] = np.frombuffer(r["weights"], np.float32)
    return LanguageModel(langs, found["family"], found["lang"])


def _vote(names: list[str], margins: dict) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most pairs (then by margin), and its weakest win as a share."""
    n = len(next(iter(margins.values()))) if margins else 0
    wins, least = np.zeros((len(names), n)), np.full((len(names), n), np.inf)
    for (a, b), m in margins.items():
        for name, side in ((a, m), (b, -m)):
            i = names.index(name)
            wins[i] += (side > 0) + 0.1 * np.tanh(side)
            least[i] = np.minimum(least[i], side)
    best = wins.argmax(axis=0)
    return best, 1 / (1 + np.exp(-2 * np.clip(least[best, np.arange(n)], -20, 20)))


def predict_languages(docs: DataFrame, model: LanguageModel, unknown: str = "und") -> DataFrame:
    """doc_id, the predicted language and a score from 0 to 1 for each row of ``docs`` (doc_id, text).

    A text that is null or has no letter gets ``unknown`` and 0.  The model's
    size depends on the number of languages alone, so it travels with the task.
    """
    bound_batches(docs.sparkSession)
    groups: dict[str, list[str]] = {}
    for lang in model.langs:
        groups.setdefault(family_of(lang), []).append(lang)
    families = sorted(groups)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in pieces(batches):
            length = np.diff(offsets)
            features = trigrams(data) if len(data) > 2 else np.zeros(0, np.int32)
            starts = offsets[:-1]
            ends = np.maximum(starts, np.minimum(offsets[1:] - 2, len(features)))

            def margin(weights: np.ndarray, starts=starts, ends=ends, features=features) -> np.ndarray:
                total = np.append(0, np.cumsum(weights[features], dtype=np.float64))
                return (total[ends] - total[np.minimum(starts, len(features))]) / np.maximum(1, ends - starts)

            n = len(length)
            family, score = np.zeros(n, int), np.ones(n)
            if len(families) > 1:
                family, score = _vote(families, {k: margin(w) for k, w in model.families.items()})
            lang = np.full(n, unknown, object)
            for i, name in enumerate(families):
                mine, names = family == i, groups[name]
                if len(names) == 1:
                    lang[mine] = names[0]
                elif mine.any():
                    best, share = _vote(names, {k: margin(w) for k, w in model.pairs.items()
                                                if k[0] in names and k[1] in names})
                    lang[mine] = np.array(names, object)[best[mine]]
                    score = np.where(mine, score * share, score)
            silent = ~np.array(rows.column(2).to_pylist(), bool) | (not model.langs)
            lang[silent], score = unknown, np.where(silent, 0.0, score)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(lang.tolist(), pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
