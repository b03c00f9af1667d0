"""Token counts by byte-pair merging with a heap and a linked list.

A word starts as one symbol per byte.  The adjacent pair of lowest rank is
merged again and again until no known pair is left; the count is the number
of initial symbols less the number of merges, so token identifiers are never
produced.  A heap holds the mergeable pairs and a doubly linked list the
symbols, which makes a word of n bytes cost n log n, however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from unicodedata import normalize

import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .exchange import bound_batches

# Contractions, runs of letters, single digits and runs of other marks are words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# The settings of a vocabulary file that counting follows; others are refused.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Words whose counts a worker remembers; only speed depends on it.
REMEMBERED = 1 << 19


def refuse_other_rules(spec: dict) -> None:
    """Raise ValueError unless ``spec``, a tokenizer file's content, splits and merges text as done here."""
    steps = (spec.get("normalizer") or {}).get("normalizers", [])
    splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    model = spec["model"]
    if ([s["type"] for s in steps] != NORMALIZERS or [s["type"] for s in splits] != ["Split", "ByteLevel"]
            or splits[0]["pattern"].get("Regex") != SPLIT or splits[1]["add_prefix_space"] or splits[1]["use_regex"]
            or model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix")):
        raise ValueError("this vocabulary splits text by rules that token counting does not know")


class WordCounter(dict):
    """Word to number of tokens, filled on demand from a word-level BPE vocabulary."""

    def __init__(self, definition: str):
        """``definition`` is the tokenizer file's JSON text (model type BPE with a word-end suffix)."""
        super().__init__()
        spec = json.loads(definition)
        refuse_other_rules(spec)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merged = [vocab[a + b] for a, b in merges]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in reversed([*enumerate(merges)])}
        # Printable Latin-1 characters stand for their own byte, the other bytes
        # for the characters from 256 on, in order.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        letters = [chr(b if b in own else next(others)) for b in range(256)]
        self.inner = [vocab[c] for c in letters]
        self.final = [vocab[c + end] for c in letters]
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None

    def __missing__(self, word: str) -> int:
        count = self[word] = self.merge(word.encode())
        return count

    def merge(self, word: bytes) -> int:
        """Number of symbols left once no adjacent pair can be merged."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.final[word[-1]]
        n = left = len(symbols)
        after, before, ranks = [*range(1, n + 1)], [*range(-1, n - 1)], self.ranks
        heap = [rank << 32 | i for i in range(n - 1)
                if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i, rank = top & 0xFFFFFFFF, top >> 32
            j = after[i]
            if j >= n or symbols[i] < 0 or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = self.merged[rank], -1
            left -= 1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (rank := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heappush(heap, rank << 32 | i)
            if h >= 0 and (rank := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heappush(heap, rank << 32 | h)
        return left

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token."""
        found = self.special.findall(text) if self.special else []
        total = len(found)
        for part in self.special.split(text) if found else [text]:
            part = normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, WORDS.findall(part)))
        if len(self) > REMEMBERED:
            self.clear()
        return total


_counters: dict[int, WordCounter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column with the number of tokens of each whole text (null: 0 tokens).

    ``tokenizer_file`` is read once by the driver and sent to the workers.
    """
    bound_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hash(definition.value)
        if key not in _counters:
            _counters[key] = WordCounter(definition.value)
        counter = _counters[key]
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(F.coalesce(text, F.lit("")))
