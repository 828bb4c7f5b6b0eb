"""Groups of similar documents found by bands, against a comparison of all pairs."""

import random

from shopflow.llm import edit_fingerprint as ef


def _edited(text, edits, pick):
    for _ in range(edits):
        at = pick.randrange(len(text))
        text = text[:at] + pick.choice(["", "x", "and "]) + text[at + pick.choice([0, 1, 3]):]
    return text


def _texts():
    """Made-up texts of many lengths, with edits all over them and copies."""
    pick = random.Random(5)
    texts = []
    for n in range(60):
        text = " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(20 + n * n // 4))
        texts += [text, *(_edited(text, 1 + k, pick) for k in range(4))]
    return texts + [texts[0], texts[0], "", "", None, "a", "ab"]


def test_bands_find_the_similar_pairs():
    prints = [ef.fingerprint(t) for t in _texts()]
    keys = [set(ef.bands(p)) for p in prints]
    similar = [(i, j) for i in range(len(prints)) for j in range(i) if ef.likeness(prints[i], prints[j]) >= ef.MIN_LIKENESS]
    found = sum(bool(keys[i] & keys[j]) for i, j in similar)
    assert len(similar) > 100 and found >= 0.95 * len(similar)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    texts = _texts()
    prints = [ef.fingerprint(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if ef.likeness(prints[i], prints[j]) >= ef.MIN_LIKENESS:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = [find(i) for i in range(len(texts))]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").repartition(3)
    for chunk in (ef.BAND_CHUNK, 2):
        monkeypatch.setattr(ef, "BAND_CHUNK", chunk)
        rows = ef.with_groups(ef.compare_with_edits(docs)).collect()
        got = {r.doc_id: r.group_id for r in rows}
        assert len(rows) == len(texts) + 1 and got[None] is None
        same = sum(got[i] == expected[i] for i in range(len(texts)))
        assert same >= 0.97 * len(texts), (same, len(texts))
        assert all(got[i] >= expected[i] for i in range(len(texts)))  # nothing is linked that isn't similar
    assert ef.with_groups(ef.compare_with_edits(docs.limit(0))).isEmpty()
