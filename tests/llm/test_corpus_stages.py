"""Stages of the corpus pipeline on small tables."""

from corpus_pipeline import cut_repeated_passages

from .conftest import prose


def test_a_shared_passage_of_just_over_fifty_words_is_cut(spark):
    passage = " ".join(word[:5] for word in prose(90, 52).split())
    assert 300 < len(passage) < 320
    own = {i: prose(i, 80) for i in range(4)}
    texts = {i: f"{own[i]}\n{passage}\n{own[i][::-1]}" if i < 2 else own[i] for i in own}
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in cut_repeated_passages(spark, docs, "").collect()}
    assert got == {i: f"{own[i]}{own[i][::-1]}" if i < 2 else own[i] for i in own}
