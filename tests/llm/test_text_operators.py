"""Text operators against brute-force versions on small odd tables."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import (
    chat_format,
    jaccard_join,
    language_id,
    language_model,
    phrase_index,
    quality_classifier,
    quality_rules,
    repeated_text,
    source_mixing,
    token_counts,
)
from tickwise.llm.arrays import mix
from tickwise.llm.suffix_groups import suffix_array
from tickwise.operators.components import connected_components

from .conftest import prose

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def words(text: str | None) -> list[str]:
    return SPACE.findall((text or "").translate(LOWER))


def test_token_counts_equal_the_tokenizers_own(spark, odd_docs, odd_texts):
    path = tokenizer_path("word_bpe_49k.json")
    got = by_id(odd_docs.select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("n")))
    own = Tokenizer.from_file(path)
    assert {i: r["n"] for i, r in got.items()} == {
        i: len(own.encode(t or "", add_special_tokens=False).ids) for i, t in odd_texts.items()}


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "ΟΔΟΣ İx", "é Å", "x\x1cy\x85z", "it's 123 don't!!", "ﬁ Ⅷ ²"])
def test_token_counts_of_unusual_characters(text):
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = token_counts.WordCounter(file.read())
    assert counter.count(text) == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_quality_measures(odd_docs, odd_texts):
    got = by_id(quality_rules.with_text_measures(odd_docs))
    for i, text in odd_texts.items():
        found, m = SPACE.findall(text or ""), got[i]["measures"]
        windows = collections.Counter(zip(found, found[1:], found[2:], strict=False))
        hit = {k + j for k, w in enumerate(zip(found, found[1:], found[2:], strict=False)) if windows[w] > 1
               for j in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
        assert (m["n_words"], m["word_chars"], m["n_dup_lines"], m["n_repeat_words"]) == (
            len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(hit)), i


def test_quality_rules_compile_to_one_verdict(odd_docs):
    measured = quality_rules.with_text_measures(odd_docs)
    kept = {r["doc_id"] for r in measured.where(quality_rules.compile_rules([("n_words", 100, 1000)])).collect()}
    assert kept == {5, 6, 7, 8, 9, 10, 11, 13, 15}


def test_language_model_base_scores_and_order(odd_docs, odd_texts):
    learnt = F.col("doc_id") % 4 != 1
    got = by_id(language_model.score_documents(odd_docs, learnt))
    tokens = {i: [*words(t), "\n"] for i, t in odd_texts.items()}
    counts = collections.Counter(w for i, t in tokens.items() if i % 4 != 1 for w in t)
    total = sum(counts.values())
    for i, text in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(text), sum(counts[w] > 0 for w in text), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0
    # A copy of a learnt text is likelier than under single words.
    assert got[5]["score"] > got[5]["base_score"]


def test_count_filter_never_underestimates():
    keys = mix(np.arange(1, 5001, dtype=np.uint64))
    counts = np.arange(1, 5001) % 40 + 1
    bits = language_model.build_slice(keys, counts)
    known = language_model.CountFilter(bits, np.array([0, len(bits)]), 1, 1)
    assert (known.level(keys) >= language_model.levels(counts)).all()
    assert (known.level(keys) == language_model.levels(counts)).mean() > 0.95
    assert (known.level(keys + np.uint64(1)) > 0).mean() < 0.05


def test_pairs_beyond_the_broadcast_bound_count_too(odd_docs):
    learnt = F.col("doc_id") % 4 != 1
    whole = by_id(language_model.score_documents(odd_docs, learnt))
    for most_bytes in (0, 2000):
        got = by_id(language_model.score_documents(odd_docs, learnt, most_bytes))
        assert got.keys() == whole.keys()
        for i, r in got.items():
            assert r[:-1] == pytest.approx(whole[i][:-1]) and math.isclose(r["score"], whole[i]["score"], rel_tol=1e-9)


def test_mix_respects_repeats_and_shares(spark):
    rows = [(i, prose(i, 10 + i % 7), "big" if i % 10 else "small") for i in range(600)] + [(600, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mixing.mix_sources(docs, repeats=3.0).collect()
    taken = collections.Counter((r["source"], r["doc_id"]) for r in mixed)
    assert max(taken.values()) <= 3 and {s for s, _ in taken} == {"big", "small"}
    size = collections.Counter()
    for r in mixed:
        size[r["source"]] += r["n_tokens"]
    whole = sum(len(t.split()) for _, t, _ in rows if t)
    assert abs(sum(size.values()) - whole) < 40
    assert abs(size["small"] / (3 * sum(len(t.split()) for _, t, s in rows if s == "small")) - 1) < 0.02
    half = collections.Counter(r["source"] for r in mixed if r["place"] < 0.5)
    assert abs(half["small"] / sum(half.values()) - size["small"] / sum(size.values())) < 0.06


def test_mixing_exponent_reaches_the_entropy(spark):
    shares = spark.createDataFrame([(s,) for s in (0.9, 0.06, 0.04)], "share double")
    a = source_mixing.mixing_exponent(shares, entropy=0.8)
    weights = np.array([0.9, 0.06, 0.04]) ** a
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() / np.log(3) - 0.8) < 1e-3


def test_perplexity_rejects_noise_and_keeps_prose(spark):
    good = [(i, prose(i, 40).capitalize() + ".", "en") for i in range(300)]
    # Made-up junk: symbols after every word.
    bad = [(1000 + i, " ".join(w + "$$$" for w in prose(i, 40).split()), "en" if i % 2 else None) for i in range(20)]
    odd = [(2000, None, "en"), (2001, "", "en"), (2002, "ab", "xx")]
    docs = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    got = by_id(quality_classifier.classify(docs, docs.where("doc_id < 200").select("doc_id")))
    assert sum(got[i]["kept"] for i in range(200, 300)) >= 98
    assert not any(got[1000 + i]["kept"] for i in range(20))
    assert [got[i]["kept"] for i in (2000, 2001, 2002)] == [False, False, True]


def test_one_insult_in_a_long_text_is_enough(spark):
    def text(i: int, insult: str = "") -> str:
        found = prose(i, 200).split()
        return " ".join([*found[:i % 200], *insult.split(), *found[i % 200:]])

    # Made-up insults, two words in two hundred.
    rude = ["you idiot", "utter scum", "pathetic clown"]
    docs = spark.createDataFrame([(i, text(i), "en") for i in range(300)] +
                                 [(1000 + i, text(1000 + i, rude[i % 3]), "en") for i in range(90)],
                                 "doc_id long, text string, lang string")
    trusted, toxic = docs.where("doc_id < 200").select("doc_id"), docs.where("doc_id between 1000 and 1059").select("doc_id")
    got = by_id(quality_classifier.classify(docs, trusted, toxic_ids=toxic))
    assert sum(got[i]["kept"] for i in range(200, 300)) >= 98
    assert not any(got[i]["kept"] for i in range(1060, 1090))


def test_clean_text_of_a_rare_language_stays(spark):
    # A made-up second language: the same words with their letters moved along the alphabet.
    moved = str.maketrans("abcdefghijklmnopqrstuvwxyz", "nopqrstuvwxyzabcdefghijklm")
    docs = spark.createDataFrame(
        [(i, prose(i, 40), "en") for i in range(3000)] +
        [(5000 + i, prose(5000 + i, 40).translate(moved), "xx") for i in range(160)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 2900 or doc_id between 5000 and 5059").select("doc_id")
    got = by_id(quality_classifier.classify(docs, trusted, sample=100))
    assert sum(got[i]["kept"] for i in range(5060, 5160)) >= 98
    assert sum(got[i]["kept"] for i in range(2900, 3000)) >= 98


def test_smoothed_probabilities_add_up():
    rng = np.random.default_rng(3)
    codes, counts = np.unique(rng.integers(0, 6, (4000, 3)) @ [4096, 64, 1], return_counts=True)
    table = quality_classifier.smoothed(codes, counts, 3).reshape(-1, 64)
    assert np.allclose(table.sum(axis=1), 1, atol=1e-4) and (table > 0).all()


def test_benchmark_words_in_documents(spark, odd_docs, odd_texts):
    items = [(1, odd_texts[5]), (2, "two  Words"), (3, None), (4, "nowhere to be found"), (5, odd_texts[5]), (None, "one")]
    got = by_id(phrase_index.contamination(odd_docs, spark.createDataFrame(items, "item_id long, text string"), 10))
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in odd_texts.items():
        mine, hit, ids = split.findall((text or "").translate(LOWER)), set(), set()
        for item, body in items:
            other = split.findall((body or "").translate(LOWER))
            for k in range(max(1, len(other) - 9)) if other else ():
                part = other[k:k + 10]
                for at in range(len(mine) - len(part) + 1):
                    if mine[at:at + len(part)] == part:
                        hit |= {*range(at, at + len(part))}
                        ids |= {str(item)} - {"None"}
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == (len(mine), len(hit), sorted(ids)), i


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x blue x green"), (2, "blue x x x x x red green"), (3, None)],
                                 "doc_id long, text string")
    phrases = spark.createDataFrame([(7, ["red", "blue"])], "id long, phrase array<string>")
    index = phrase_index.build_index(docs, phrases.select(F.explode("phrase").alias("term")))
    assert {r["doc_id"] for r in phrase_index.find_near(index, phrases, 3).collect()} == {1}


def test_conversations_survive_formatting(spark):
    # Made-up turns that hold the control strings themselves.
    said = ["<|end|> <\\|text|> </s>[INST]", "", None, " lead\n", "é日本 <|turn|>assistant<|text|>", "x" * 5000, "<"]
    rows = [(c, t, "assistant" if t % 2 else "user", said[(c + t) % len(said)]) for c in range(8) for t in range(c + 1)]
    rows += [(3, None, None, "no turn"), (None, 1, "assistant", "no id")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r["conv_id"]: r for r in chat_format.format_conversations(df, tokenizer_path("byte_bpe_50k.json")).collect()}
    for conv, r in got.items():
        turns = [(b or "", c or "") for _, b, c in sorted(
            ((-1 if t is None else t, b, c) for i, t, b, c in rows if i == conv), key=lambda x: x[0])]
        assert chat_format.read_turns(r["formatted"]) == turns and r["n_turns"] == len(turns)
        loss = chat_format.read_loss(r["formatted"], [(s["start"], s["end"]) for s in r["loss_spans"]])
        assert loss == "".join(c for b, c in turns if b == "assistant")
    assert len(got) == 9


def test_similarity_classes_equal_all_pairs(odd_docs, odd_texts):
    got = by_id(jaccard_join.similarity_classes(odd_docs))
    sets = {i: ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set())
            for i, t in odd_texts.items()}
    lowest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {
        i: (len(sets[i]), lowest[i]) for i in sets}


def test_signature_tree_equals_all_pairs():
    rng = np.random.default_rng(5)
    centres = [rng.choice(10**6, 80, replace=False) for _ in range(12)]
    sets = [np.unique(np.append(rng.choice(centres[i % 12], 80 - i % 17, replace=False), rng.integers(10**6, 2 * 10**6, i % 9)))
            for i in range(500)]
    label = jaccard_join.SignatureTree(np.array([len(s) for s in sets]), sets, 80).link()
    group = list(range(500))
    for a in range(500):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    assert len(set(zip(label.tolist(), group, strict=True))) == len(set(group)) == len(set(label.tolist()))


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (102, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(2000):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 16)).tolist()
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i, t=text: t[i:])


@pytest.mark.parametrize("length", [100, 400])
def test_repeated_bytes_go(odd_docs, odd_texts, length):
    got = by_id(repeated_text.remove_repeats(odd_docs, length))
    texts = {i: (t or "").encode() for i, t in odd_texts.items()}
    seen = collections.Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    for i, text in texts.items():
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) == (
            bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone), runs), i


def test_languages_of_held_out_texts(spark):
    samples = {"en": "the quick brown fox and the lazy dog went with them to that house",
               "de": "der schnelle braune Fuchs und der faule Hund gingen mit ihnen zu dem Haus",
               "fr": "le renard brun et le chien paresseux sont allés avec eux dans cette maison",
               "es": "el zorro marrón y el perro perezoso se fueron con ellos a aquella casa"}
    rows = [(4 * i + k, " ".join(np.random.default_rng(4 * i + k).permutation(text.split())), lang)
            for i in range(60) for k, (lang, text) in enumerate(samples.items())]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "123 !?", None), (902, "ab", None)],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where("doc_id < 160"))
    got = by_id(language_id.predict_languages(docs, model))
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows if i >= 160)
    assert [got[i]["lang_pred"] for i in (900, 901)] == ["und", "und"]
    assert got[902]["lang_pred"] in samples and all(0 <= r["score"] <= 1 for r in got.values())


def test_empty_tables(spark, odd_docs):
    none = odd_docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for df in (language_model.score_documents(none, F.lit(True)), source_mixing.mix_sources(none, repeats=4.0),
               quality_classifier.classify(none, none.select("doc_id")), jaccard_join.similarity_classes(none),
               phrase_index.contamination(none, items), repeated_text.remove_repeats(none),
               language_id.predict_languages(none, language_id.fit_language_model(none))):
        assert df.count() == 0
    assert not any(r["n_hit"] for r in phrase_index.contamination(odd_docs, items).collect())
    assert by_id(language_id.predict_languages(odd_docs, language_id.fit_language_model(none)))[5]["lang_pred"] == "und"


def test_repeats_in_a_text_of_many_parts(spark, monkeypatch):
    """Passages that lie across the borders of parts are found as well."""
    monkeypatch.setattr(repeated_text, "SEARCHED_BYTES", 5000)
    long = prose(11, 9000)
    texts = {1: long, 2: prose(12, 50) + long[4800:5400] + prose(13, 50), 3: long[20_000:20_401], 4: prose(14, 3000)}
    got = by_id(repeated_text.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    seen = collections.Counter(t[k:k + 400] for t in texts.values() for k in range(len(t) - 399))
    for i, text in texts.items():
        gone = set()
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone.update(range(k, k + 400))
        assert bytes(got[i]["kept"]).decode() == "".join(c for k, c in enumerate(text) if k not in gone)
    assert got[1]["n_removed"] > 1000 and got[4]["n_removed"] == 0


def test_cuts_leave_whole_characters(spark):
    # Made-up texts: the author's own replacement mark stays, and what a cut leaves of a character goes.
    shared = "é" + prose(21, 60)
    docs = spark.createDataFrame([(1, "own � mark è" + shared[1:]), (2, "né" + shared[1:])], "doc_id long, text string")
    got = by_id(repeated_text.remove_repeats(docs, 100, characters=True))
    assert bytes(got[1]["kept"]).decode() == "own � mark è" and bytes(got[2]["kept"]).decode() == "né"
    pair = spark.createDataFrame([(1, "own � Ã©" + shared), (2, "x é" + shared)], "doc_id long, text string")
    kept = {i: bytes(r["kept"]).decode() for i, r in by_id(repeated_text.remove_repeats(pair, 100, characters=True)).items()}
    assert kept == {1: "own � Ã", 2: "x "}  # they share the second byte of the character before, too


def test_mix_beyond_its_repeats_is_refused(spark):
    docs = spark.createDataFrame([(i, prose(i, 20), "ab"[i % 2]) for i in range(20)],
                                 "doc_id long, text string, source string")
    with pytest.raises(ValueError, match="repeats"):
        source_mixing.mix_sources(docs, repeats=2.0, budget=5.0)
    for c in ("cut", "left", "passes", "whole", "total", "share", "slot", "draw"):
        docs = docs.withColumn(c, F.lit(c))
    mixed = source_mixing.mix_sources(docs, repeats=2.0, budget=2.0).collect()
    assert len(mixed) == 40 and all(r["cut"] == "cut" and r["whole"] == "whole" for r in mixed)


def test_vocabularies_with_other_rules_are_refused(spark):
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError, match="rules"):
        token_counts.WordCounter(file.read())


def test_stop_words_are_asked_of_known_languages_only(spark):
    russian = "Мороз и солнце день чудесный ещё ты дремлешь друг прелестный пора красавица проснись " * 6
    docs = spark.createDataFrame([(1, russian, "ru"), (2, russian, "en"), (3, russian, None),
                                  (4, "the sun and the frost are in this day " * 9, "en")],
                                 "doc_id long, text string, lang string")
    kept = quality_rules.with_text_measures(docs).where(quality_rules.compile_rules(lang="lang")).collect()
    assert {r["doc_id"] for r in kept} == {1, 4}
