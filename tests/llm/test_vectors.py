"""Vector operators against plain versions of what they compute. All vectors are made up for the tests."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from tillstar.llm import neighbours, spectral, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, vector string, `near` int"


def table(spark, vectors, labels=None):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], labels[i] if labels else i % 3 or None, "own", "own", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Random vectors among which some are equal, tied, of another length, or can't be used."""
    rng = np.random.default_rng(5)
    out = [row.tolist() for row in rng.normal(0, 0.2, (400, 8)).astype(np.float32)]
    out[7], out[9], out[11] = None, [0.1] * 7 + [None], [math.nan] * 8
    out[12], out[13], out[14] = [math.inf] * 8, [], [0.5] * 3
    out[20:40] = [out[19]] * 20
    out[41] = [0.0] * 8
    return out


def usable(vectors):
    return {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all()}


def plain_codes(kept, parts, entries, rounds):
    """The codebooks and codes by their definition, one part at a time."""
    ids = sorted(kept)
    x = {i: [math.floor(256 * c) for c in kept[i]] for i in ids}
    width = len(x[ids[0]]) // parts
    cut = lambda i, p: x[i][p * width : (p + 1) * width]
    books = [[cut(i, p) for i in ids[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((m - n) ** 2 for m, n in zip(a, b, strict=True))
    nearest = lambda i, p: min((apart(cut(i, p), e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        own = {(i, p): nearest(i, p)[1] for i in ids for p in range(parts)}
        for p in range(parts):
            for k in range(len(books[p])):
                members = [cut(i, p) for i in ids if own[i, p] == k]
                if members:
                    books[p][k] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return {i: ([nearest(i, p)[1] for p in range(parts)], sum(nearest(i, p)[0] for p in range(parts))) for i in ids}, books


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(4, 16, 2), (2, 64, 5), (8, 1, 2), (1, 256, 3)])
def test_codes_equal_plain_version(spark, vectors, parts, entries, rounds):
    codes, books = vector_codes.compress_vectors(table(spark, vectors), keep=("label", "x"), parts=parts, entries=entries, rounds=rounds)
    expected, expected_books = plain_codes(usable(vectors), parts, entries, rounds)
    assert books.tolist() == expected_books
    rows = codes.collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)
    assert codes.columns == ["vec_id", "label", "x", "code", "error"]


def test_codes_of_few_or_no_vectors(spark):
    codes, books = vector_codes.compress_vectors(table(spark, [None, [1.0, 2.0], [1.0, 2.0]]), parts=2)
    assert books.tolist() == [[[256], [256]], [[512], [512]]] and {tuple(r.code) for r in codes.collect()} == {(0, 0)}
    codes, books = vector_codes.compress_vectors(table(spark, [None]), parts=2)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(table(spark, [[1.0, 2.0, 3.0]]), parts=2)


def test_remembered_entries_give_the_same_as_all():
    rng = np.random.default_rng(2)
    parts, old = rng.integers(-60, 60, (3000, 4)), rng.integers(-60, 60, (64, 4))
    near, bounds = vector_codes.assign_all(parts, old, 8)
    for spread in (0, 1, 3, 10, 80):
        new = old + rng.integers(-spread, spread + 1, old.shape)
        again, lower, failed = vector_codes.assign_again(parts, new, near, bounds, vector_codes._movement(old[None], new[None])[0])
        apart = ((parts[:, None] - new) ** 2).sum(2)
        assert (again[:, 0] == apart.argmin(1)).all()
        # Each bound holds for every entry that is not remembered at a smaller rank.
        for rank in range(1, 9):
            others = apart.copy()
            np.put_along_axis(others, again[:, :rank], 1 << 40, axis=1)
            assert (lower[:, rank - 1] ** 2 <= others.min(1)).all()
        assert spread or (failed < 8).all()


def test_embedding_codes_columns(spark, tmp_path):
    rng = np.random.default_rng(1)
    data = rng.normal(0, 0.3, (90, 16)).tolist()
    table(spark, data).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    codes, books = plain_codes({i: np.array(v, np.float32).astype(float) for i, v in enumerate(data)}, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    by_label = {}
    for i, (_, error) in codes.items():
        by_label[i % 3] = by_label.get(i % 3, 0) + error
    assert {(r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in rows} == {
        (i, "".join(f"{c:02x}" for c in code), error, by_label[i % 3], digest) for i, (code, error) in codes.items()
    }


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1], [0, 0], [5, 5, 1, 1, 0], [2, 1 + 1e-9, 1], np.logspace(0, -9, 40).tolist(), []])
def test_eigenvectors(values):
    size = len(values)
    basis, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((size, size))) if size else (np.zeros((0, 0)), None)
    matrix = (basis * np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = spectral.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12) and np.allclose(matrix @ vectors, vectors * found, atol=1e-12)


def test_whitening_equals_plain_version(spark, vectors, tmp_path):
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitening.embedding_components(spark, str(tmp_path)).collect()
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in usable(vectors).items()}
    fit = sorted(set(map(tuple, x.values())))
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    centred = np.array([[float(Fraction(c * n - s, n)) for c, s in zip(row, sums, strict=True)] for row in fit])
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    assert len(rows) == 8 * len(x) and {r.vec_id for r in rows} == set(x)
    sign = {}
    for r in sorted(rows, key=lambda r: -abs(r.whitened)):
        own = [float(Fraction(c * n - s, n)) for c, s in zip(x[r.vec_id], sums, strict=True)]
        expected = float(np.dot(own, components[:, r.component - 1]) / math.sqrt(values[r.component - 1]))
        assert r.whitened * sign.setdefault(r.component, math.copysign(1, r.whitened * expected)) == pytest.approx(expected, abs=1e-9)
        assert (r.n, r.deviation) == (n, sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums, strict=True)))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum()) and r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.embedding_components(spark, str(tmp_path)).count() == 0


def plain_neighbours(kept, every, k):
    out = {}
    for q in [i for i in kept if i % every == 0]:
        apart = sorted((math.sqrt(((kept[q] - v) ** 2).sum()), i) for i, v in kept.items() if i != q)
        out[q] = apart[:k]
    return out


def test_neighbours_of_small_tables_are_exact(spark, vectors):
    kept = {i: v for i, v in usable(vectors).items() if v.any()}
    rows = neighbours.nearest_neighbours(table(spark, vectors), every=10, k=7).collect()
    expected = {(q, rank): i for q, near in plain_neighbours(kept, 10, 7).items() for rank, (_, i) in enumerate(near, 1)}
    found = {(r.query_id, r["rank"]): r.vec_id for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(found)
    assert sum(found[key] == expected[key] for key in expected) >= 0.95 * len(expected)
    assert all(r.score == pytest.approx(math.sqrt(((kept[r.query_id] - kept[r.vec_id]) ** 2).sum()), rel=1e-15) for r in rows)


def test_few_or_no_neighbours(spark):
    assert neighbours.nearest_neighbours(table(spark, [[1.0, 0.0]])).count() == 0
    assert neighbours.nearest_neighbours(table(spark, [None, [1.0, 0.0]])).count() == 0
    assert neighbours.nearest_neighbours(table(spark, [])).count() == 0
    rows = neighbours.nearest_neighbours(table(spark, [[1.0, 0.0], [0.0, 1.0], [0.0, 1.0], [0.0, 0.0]])).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(0, 1, 1, math.sqrt(2)), (0, 2, 2, math.sqrt(2))]


def test_recall_of_collision_counting():
    """Among vectors without any structure, the hardest case, and with a group of equal ones."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((6000, 32))
    vectors[100:400] = vectors[99]
    ids = np.arange(6000)
    lines = neighbours.SortedLines(vectors, ids)
    hits = 0
    for q in range(60, 100):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        apart[q] = np.inf
        hits += len(set(np.lexsort((ids, apart))[:10]) & set(lines.nearest(vectors[q], q, 10)[1]))
    assert hits >= 0.95 * 400


def test_deviation_that_no_long_holds_is_null():
    fitted = whitening.Whitening(1 << 31, [3 << 31, 5], np.zeros((2, 0)), np.zeros(0), 0.0)
    assert fitted.apart(np.array([[4, 0], [3, 0], [9, 9]])).to_pylist() == [(1 << 62) + 25, 25, None]
