"""Near words against a comparison of all pairs."""

import random

from keytrail.llm import spelling
from keytrail.llm.spelling import SortedWords, spelling_variants, word_counts


def one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def random_words(n: int, letters: str = "abé") -> list[str]:
    source = random.Random(4)
    return sorted({"".join(source.choices(letters, k=source.randrange(1, 9))) for _ in range(n)})


def test_scan_finds_the_words_one_edit_away():
    words = random_words(300)
    found = SortedWords(words)
    for word in words[::7]:
        assert sorted(found.near(word)) == [w for w in words if one_edit_apart(w, word)]


def expected(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best and n[best] >= 5 * n[word]:
            form[word] = best
    out = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        out[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # With few words in a file, files are halved until only the place of the edit is open.
    monkeypatch.setattr(spelling, "MOST_FILED", 10)
    source = random.Random(5)
    counts = {w: 5 * 5 ** source.randrange(6) for w in random_words(300)}
    table = spark.createDataFrame([*counts.items(), ("rare", 4), (None, 50)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(table).collect()}
    assert found == expected(counts)
    assert any(root not in (word, form) for word, (form, root, *_) in found.items())


def test_words_of_unusual_texts(spark):
    rows = [("Ärger-ÄRGER straße42STRASSE",), (None,), ("",), ("x" * 100_000 + " short",), ("STRASSE",)]
    docs = spark.createDataFrame(rows, "text string").selectExpr("text", "1 AS word", "2 AS n")
    found = {r.word: r.n for r in word_counts(docs, 5).collect()}
    assert found == {"Ärger": 2, "strasse": 2, "straße": 1, "x" * 100_000: 1, "short": 1}


def test_no_words_give_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
