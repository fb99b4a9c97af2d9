"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from outcome_mart.llm import vector_codes


def test_walsh_rows_change_sign_once_more_each():
    matrix = vector_codes.walsh(16)
    assert (matrix @ matrix.T == 16 * np.eye(16)).all()
    assert [(row[1:] != row[:-1]).sum() for row in matrix] == list(range(16))


@pytest.mark.parametrize("width", [1, 3, 4, 7])
def test_nearest_entry(width):
    rng = np.random.default_rng(width)
    parts, entries = rng.integers(-5, 6, (300, width)), rng.integers(-5, 6, (20, width))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest(parts, entries)
    assert (entry == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def _expected(vectors, n_parts, n_entries, rounds):
    """Codes and errors by id, and the codebooks, in plain Python."""
    width = math.ceil(max(map(len, vectors.values())) / n_parts)
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (n_parts * width - len(v)) for i, v in vectors.items()}
    part = lambda i, p: whole[i][p * width : (p + 1) * width]
    books = [[part(i, p) for i in sorted(whole)[:n_entries]] for p in range(n_parts)]
    find = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in whole:
                members.setdefault(find(part(i, p), book)[1], []).append(part(i, p))
            for k, found in members.items():
                book[k] = [sum(column) // len(found) for column in zip(*found)]
    found = {i: [find(part(i, p), books[p]) for p in range(n_parts)] for i in whole}
    return {i: ([k for _, k in f], sum(e for e, _ in f)) for i, f in found.items()}, books


def test_codes_errors_and_codebooks(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 50)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=12).astype(np.float32).tolist() for i in range(200)} | {300: [0.0] * 12, 301: [0.5], 302: []}
    vectors |= {400 + i: vectors[7] for i in range(30)}
    odd = [(500, None, 1, 0), (501, [1.0, None], 1, 0), (502, [float("nan")], 1, 0), (503, [float("-inf")], None, 0)]
    rows = [(i, v, None if i % 5 == 0 else i % 3, 9) for i, v in vectors.items()] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, error int")
    codes, books = vector_codes.compress(table, n_parts=4, n_entries=16)
    want, want_books = _expected(vectors, 4, 16, 2)
    assert books.tolist() == want_books
    got = vector_codes.with_group_error(codes, "label", "label_error").collect()
    assert len(got) == len(want) and {r.vec_id: (r.code, r.error) for r in got} == want
    for r in got:
        assert r.label_error == sum(x.error for x in got if x.label == r.label)


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(0)):
        codes, books = vector_codes.compress(rows)
        assert codes.count() == 0 and books.size == 0


def test_few_and_very_large_vectors(spark):
    table = spark.createDataFrame([(1, [3e38, -3e38]), (2, [0.1, 0.2])], "vec_id long, embedding array<float>")
    codes, _ = vector_codes.compress(table, n_parts=2)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == {1: ([0, 0], 0), 2: ([1, 1], 0)}
