"""Small document tables with odd rows."""

import pytest

WORDS = ("river stone amber quiet lantern field copper morning ladder velvet window harbor "
         "silver garden thunder pocket marble candle forest ribbon").split()


def prose(seed: int, n: int) -> str:
    """n words that look random but are the same for the same seed."""
    out, x = [], seed * 7919 + 13
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[x >> 16 & 15] + WORDS[x >> 8 & 15][:3])
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    base = prose(1, 120)
    texts = {0: None, 1: "", 2: " \n\t ", 3: "One", 4: "two words", 5: base, 6: base, 7: base.upper(),
             8: base.replace(base.split()[60], "changed", 1), 9: prose(2, 120) + "\n" + base,
             10: prose(3, 90) + "\n" + prose(3, 90), 11: "aaaa " * 400, 12: prose(4, 30_000),
             13: "Ünïcödé straße ÇA <|endoftext|> 𝔘 日本語 " * 30, 14: "x" * 3000, 15: prose(5, 60) + " " + base[:700]}
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """doc_id, text and columns that operators use themselves; null languages and sources included."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", i, i)
            for i, t in odd_texts.items()]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_tokens long, part long").repartition(3)
