"""Rule-based quality filtering as one Spark projection.

A table of thresholds is compiled into column expressions over the text's
length, symbol, stop-word and line ratios.  No user function runs: Spark
evaluates everything in the JVM, beside the scan, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Function words of running text in LANGUAGES; texts of other languages are not asked for them.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on are this from an or at which "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als "
    "le la les de des du et un une en est que qui dans pour au sur par pas avec "
    "el los las y una por con del se lo para es su al como más").split()

# One rule per row: measure, lowest and highest value kept (None: no bound).
RULES = (
    ("n_words", 1, None),
    ("mean_word_chars", 1.5, 20.0),
    ("symbol_ratio", None, 0.1),
    ("shout_ratio", None, 0.5),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.3),
)


def words_of(text: Column) -> Column:
    """Array of the text's words; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def with_text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are made of, in columns of one struct ``measures``.

    ``n_repeat_words`` counts the words inside three-word windows whose text
    occurs twice or more, the first occurrence included: the window hashes
    are sorted with their positions, neighbours with equal hashes are kept,
    and the kept windows' lengths are added without counting overlaps twice.
    """
    # Each step is used several times by the next one, so Spark keeps the
    # projections apart and evaluates every step once.
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_words", words_of(F.col(text)))
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_hashes")
    out = out.withColumn("_windows", F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2)))))
    # Position in the low bits, as much of the hash as fits above: plain longs
    # sort several times faster than pairs.
    out = out.withColumn("_bits", F.ceil(F.log2(F.size("_windows") + F.lit(1))).cast("int"))
    out = out.withColumn("_sorted", F.sort_array(F.transform(
        "_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long")))))

    def place(x: Column) -> Column:
        return x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1).cast("int")

    at = lambda i: F.get("_sorted", i)
    pairs = F.filter(F.sequence(F.lit(1), F.size("_sorted") - 1), lambda i: F.call_function(
        "shiftrightunsigned", at(i).bitwiseXOR(at(i - 1)), F.col("_bits")) == 0)
    pairs = F.when(F.size("_sorted") > 1, F.transform(pairs, lambda i: F.array(place(at(i - 1)), place(at(i)))))
    pairs = F.filter(pairs, lambda p: F.get("_windows", p[0]) == F.get("_windows", p[1]))
    out = out.withColumn("_repeats", F.sort_array(F.array_distinct(F.flatten(pairs))))
    repeat_words = F.aggregate(
        F.transform("_repeats", lambda p, i: F.least(
            F.lit(3), F.coalesce(F.get("_repeats", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda a, x: a + x)
    out = out.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    joined = F.array_join("_words", "")
    return out.withColumn("_joined", joined).withColumn("measures", F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.char_length("_joined").cast("long").alias("word_chars"),
        (F.char_length("_joined") - F.char_length(F.translate("_joined", SYMBOLS, "")))
        .cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(repeat_words, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*sorted(set(STOP_WORDS)))))
        .cast("long").alias("n_stop_words"),
        F.size(F.filter("_words", lambda w: (w == F.upper(w)) & (w != F.lower(w)) & (F.char_length(w) > 1)))
        .cast("long").alias("n_shouted"),
    )).drop("_words", "_hashes", "_windows", "_bits", "_sorted", "_repeats",
           "_lines", "_joined")


def ratios(measures: str = "measures") -> dict[str, Column]:
    """The measures that rules may name."""
    m = F.col(measures)
    part = lambda a, b: F.when(m[b] > 0, m[a] / m[b]).otherwise(F.lit(0.0))
    return {
        "n_words": m["n_words"],
        "mean_word_chars": part("word_chars", "n_words"),
        "symbol_ratio": part("n_symbols", "word_chars"),
        "shout_ratio": part("n_shouted", "n_words"),
        "stop_word_ratio": part("n_stop_words", "n_words"),
        "dup_line_ratio": part("n_dup_lines", "n_lines"),
        "repeat_word_ratio": part("n_repeat_words", "n_words"),
    }


def compile_rules(rules=RULES, measures: str = "measures", lang: str | None = None) -> Column:
    """One boolean column: whether a row is inside every rule's bounds.

    ``lang`` names the column with each text's language.  Rules on stop words
    hold for LANGUAGES and for texts of unknown (null) language only; without
    ``lang`` they hold for all texts.
    """
    known, verdict = ratios(measures), F.lit(True)
    if lang is not None:
        other = F.coalesce(~F.col(lang).isin(*LANGUAGES), F.lit(False))
        rules = [(n, *bounds) for n, *bounds in rules if n != "stop_word_ratio"] + [
            (n, *bounds, other) for n, *bounds in rules if n == "stop_word_ratio"]
    for name, low, high, *exempt in rules:
        inside = F.lit(True)
        if low is not None:
            inside = inside & (known[name] >= low)
        if high is not None:
            inside = inside & (known[name] <= high)
        verdict = verdict & (inside | exempt[0] if exempt else inside)
    return verdict
