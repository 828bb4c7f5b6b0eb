"""Vector codes, nearest vectors and periodic runs against brute force, on small made-up rows."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm import nearest, periodic_runs, vector_codes

# columns that share names with inner ones
VECTORS = "vec_id long, embedding array<float>, label int, code string, score double, rank int"


def _vector_rows(count=120, size=16):
    pick = np.random.default_rng(5)
    made = pick.normal(size=(count, size)).astype(np.float32)
    made[40:60] = made[40]  # copies
    made[60] = -made[40]
    made[61] = made[41] * 2
    return [(n * 5, row.tolist(), None if n % 9 == 0 else n % 4, "c", 0.5, 7) for n, row in enumerate(made)]


ODD_VECTORS = [(7, None, 1, "c", 0.5, 7), (8, [1.0] * 15 + [None], 1, "c", 0.5, 7),
               (9, [float("nan")] * 16, None, "c", 0.5, 7), (11, [float("inf")] + [0.0] * 15, 2, "c", 0.5, 7),
               (None, [1.0] * 16, 2, "c", 0.5, 7), (12, [1.0] * 3, 2, "c", 0.5, 7), (13, [], 2, "c", 0.5, 7)]


@given(st.integers(0, 6), st.integers(1, 9), st.integers(0, 40), st.integers(0, 40), st.randoms())
def test_products_of_limbs_are_exact(rows, width, left_bits, right_bits, pick):
    left_bits = min(left_bits, 59 - right_bits)  # so that results fit 64 bits
    a, b = ([[pick.randint(-1 << bits, 1 << bits) for _ in range(width)] for _ in range(n)]
            for bits, n in ((left_bits, rows), (right_bits, 3)))
    expected = [[sum(x * y for x, y in zip(r, s)) for s in b] for r in a]
    found = vector_codes.exact_products(np.array(a, np.int64).reshape(rows, width), np.array(b, np.int64))
    assert found.tolist() == expected


def test_codes_equal_those_of_plain_whole_number_arithmetic(spark):
    rows = _vector_rows()
    found = vector_codes.compressed_vectors(
        spark.createDataFrame(rows + ODD_VECTORS, VECTORS).repartition(5), parts=4, entries=6, rounds=3)
    steps = {r[0]: [int(np.floor(np.float64(np.float32(x)) * 4096)) for x in r[1]] for r in rows}
    cut = {i: [x[p * 4:p * 4 + 4] for p in range(4)] for i, x in steps.items()}
    books = [[cut[i][p] for i in sorted(cut)[:6]] for p in range(4)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(3):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for parts in cut.values():
                members[best(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[n])] if n in members else entry
                        for n, entry in enumerate(book)]
    nearest_ones = {i: [best(part, book) for part, book in zip(parts, books)] for i, parts in cut.items()}
    errors = {i: sum(error for error, _ in x) for i, x in nearest_ones.items()}
    labels = {r[0]: r[2] for r in rows}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == {
        i: ("".join(f"{n:02x}" for _, n in x), errors[i],
            sum(errors[j] for j in errors if labels[j] == labels[i]), digest)
        for i, x in nearest_ones.items()}


def test_codes_of_few_repeated_or_no_vectors(spark):
    rows = [(1, [0.5] * 8, 1, "c", 0.5, 7)] * 3
    found = vector_codes.compressed_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert [(r.vec_id, r.code, r.error) for r in found] == [(1, "00" * 8, 0)] * 3
    assert vector_codes.compressed_vectors(spark.createDataFrame(ODD_VECTORS[:4], VECTORS)).collect() == []


@pytest.mark.parametrize("block_rows", [1 << 17, 7])
def test_nearest_vectors_are_those_of_all_pairs(spark, block_rows):
    rows = _vector_rows()
    zero = [(14, [0.0] * 16, 1, "c", 0.5, 7)]
    table = spark.createDataFrame(rows + ODD_VECTORS + zero + rows[:3], VECTORS).repartition(4)
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, "vec_id % 20 = 0", 4, block_rows).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    vectors = {r[0]: np.array(r[1], np.float32).astype(np.float64) for r in rows}

    def cosine(a, b):
        # summed in one order for all, so that copies tie
        return (a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum()))

    assert set(found) == {i for i in vectors if i % 20 == 0}
    for query, near in found.items():
        best = sorted((-round(cosine(vectors[query], v), 12), i) for i, v in vectors.items() if i != query)[:4]
        assert [(rank, i) for rank, i, _ in sorted(near)] == [(n + 1, i) for n, (_, i) in enumerate(best)]
        assert [s for _, _, s in sorted(near)] == pytest.approx([-s for s, _ in best], abs=1e-11)


def test_fewer_candidates_than_neighbours_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1, "c", 0.5, 7), (3, [1e30, 1e30], 1, "c", 0.5, 7),
                                   (4, [1e-30, 0.0], 1, "c", 0.5, 7)], VECTORS)
    found = nearest.nearest_neighbours(table, "vec_id = 0").orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(4, 1.0), (3, 0.707107)]
    assert nearest.nearest_neighbours(table.where("vec_id = 0"), "true").collect() == []
    assert nearest.nearest_neighbours(table.limit(0), "true").collect() == []


def _plain_runs(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=40), st.text("abc", max_size=9), st.integers(0, 9)), max_size=6),
       st.integers(1, 8), st.integers(2, 5))
def test_runs_are_those_of_comparing_all_words(made, min_words, min_periods):
    texts = [list(head + loop * times + head[:3]) for head, loop, times in made]
    found = list(periodic_runs._with_runs([" ".join(t).encode() for t in texts], min_words, min_periods))
    for words, (runs, left) in zip(texts, found, strict=True):
        assert runs == _plain_runs(words, min_words, min_periods)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert left.decode().split() == [w for i, w in enumerate(words) if i not in gone]


@given(st.lists(st.integers(0, 2), max_size=90))
def test_common_extensions_are_those_of_comparing_words(words):
    pairs = np.array([(a, b) for a in range(len(words) + 1) for b in range(len(words) + 1) if a != b], np.int64).reshape(-1, 2)
    found = periodic_runs.CommonExtensions(np.array(words, np.int64))(pairs[:, 0], pairs[:, 1])
    for (a, b), length in zip(pairs.tolist(), found.tolist()):
        assert words[a:a + length] == words[b:b + length]
        assert max(a, b) + length == len(words) or words[a + length] != words[b + length]


def test_summary_of_runs_in_odd_documents(spark):
    texts = ["go " * 6, "a b c " * 5 + "x", None, "", " \t", "one two", "a " * 8 + "b " * 8, "é é " * 7]
    docs = spark.createDataFrame([(n, t, "r", "c") for n, t in enumerate([*texts, texts[0]])],
                                 "doc_id long, text string, runs string, collapsed string")
    found = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_summary(docs).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    nothing = (0, None, None, None, None, digest(""), digest(""))
    assert found == {
        0: (1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("go")),
        1: (1, 0, 15, 3, 5000, digest("0,15,3\n"), digest("a b c x")),
        2: nothing, 3: nothing, 4: nothing, 5: (*nothing[:6], digest("one two")),
        6: (2, 0, 8, 1, 8000, digest("0,8,1\n8,8,1\n"), digest("a b")),
        7: (1, 0, 7, 1, 7000, digest("0,7,1\n"), digest("é é")),
        8: (1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("go"))}
    assert periodic_runs.run_summary(docs.limit(0)).collect() == []
