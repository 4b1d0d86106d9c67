"""Periodic runs, licence notices and whitening against brute-force versions.
All texts and vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cartstar.llm import license_scan, repeated_runs, whitening
from cartstar.llm.queries import run_digests, whitened_embeddings

DOCS = "doc_id bigint, text string, runs string, found int, n_words string"

# ---------------------------------------------------------------- periodic runs


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by its definition."""
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            stretch = words[at:end + q]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if end > at and len(stretch) >= max(6, 4 * q) and not smaller:
                found.add((at, len(stretch), q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_their_definition():
    draw, total = random.Random(3), 0
    for _ in range(1500):
        letters = draw.choice([1, 2, 3, 6])
        words = [draw.randrange(letters) for _ in range(draw.randrange(60))]
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = draw.randrange(1, len(words) - start + 1)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))]
        runs = repeated_runs.find_runs(words)
        assert [tuple(run) for run in runs] == slow_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert repeated_runs.collapse(words, runs) == [word for i, word in enumerate(words) if i not in repeated]
        total += len(runs)
    assert total > 500


def test_rare_words_split_the_text():
    prose = [f"w{i}" for i in range(500)]
    words = prose + ["a", "b", "c"] * 5 + prose + ["a"] * 3
    assert repeated_runs.surviving_segments(np.unique(words, return_inverse=True)[1]) == [(500, 515)]


def test_runs_of_odd_texts(spark):
    texts = [None, "", " \n ", "one", "ha " * 6, "ha " * 5, "x\x1cx " * 4, "la\tli\n" * 200_000, "é 漢 " * 4, "é 漢 " * 4]
    docs = spark.createDataFrame([(i, text, "kept", None, "x") for i, text in enumerate(texts)], DOCS).repartition(3)
    scan = repeated_runs.scan_runs(docs.text)
    rows = {row.doc_id: row.scan for row in docs.select("doc_id", scan.alias("scan")).collect()}
    assert [[tuple(run) for run in rows[i].runs] for i in range(len(texts))] == [
        [], [], [], [], [(0, 6, 1)], [], [], [(0, 400_000, 2)], [(0, 8, 2)], [(0, 8, 2)]]
    assert [rows[i].collapsed for i in (0, 1, 2, 4, 7, 8)] == ["", "", "", "ha", "la li", "é 漢"]
    assert run_digests(docs).count() == len(texts)
    assert run_digests(docs.where("doc_id < 0")).collect() == []


# ---------------------------------------------------------------- licences


def slow_blocks(words: list[bytes], template: list[bytes], threshold: float) -> set[int]:
    """Places of template words inside any block that holds enough of them."""
    wanted, span, covered = set(template), len(template) * 3 // 2, set()
    for start in range(1 - span, len(words)):
        block = range(max(0, start), min(len(words), start + span))
        if len(wanted.intersection(words[i] for i in block)) >= math.ceil(threshold * len(wanted) - 1e-9):
            covered.update(i for i in block if words[i] in wanted)
    return covered


def test_no_block_is_missed(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(14)]
    notices = {"a": ["w0 w1 w2 w3 w4 w5 w6 w7 w8 w9"], "b": ["w3 w10 w3 w11"]}
    phrases = {"p": "w1 w2", "q": "w5 w5 w6"}
    texts = [" ".join(draw.choices(vocabulary, k=draw.choice([0, 3, 12, 40, 120]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, text.upper(), None, 1, "x") for i, text in enumerate(texts)], DOCS).repartition(4)
    rows = {row.doc_id: row for row in license_scan.find_notices(docs, phrases, notices, 0.7).collect()}
    hits = 0
    for i, text in enumerate(texts):
        words = text.encode().split()
        assert rows[i].n_words == len(words)
        for label, phrase in phrases.items():
            wanted = phrase.encode().split()
            places = [at for at in range(len(words)) if words[at:at + len(wanted)] == wanted]
            assert [match.start for match in rows[i].phrases if match.label == label] == places
        for label, (notice,) in notices.items():
            template = notice.encode().split()
            covered = {at for match in rows[i].notices if match.label == label
                       for at in range(match.start, match.start + match.length) if words[at] in template}
            assert covered == slow_blocks(words, template, 0.7)
            hits += bool(covered)
    assert hits > 30


def test_usual_notices(spark):
    texts = ["Prose.\n# Licensed under the\n# Apache License, Version 2.0 (the \"License\")", "Licensed under CC BY-NC 4.0.", None, "",
             "We had no license to permit the use of apache and mit in public.", "the MIT-License" + " word" * 200_000 + " MIT license",
             license_scan.NOTICES["mit"][0].replace(" ", "\n * ").replace("hereby", "herewith")]
    docs = spark.createDataFrame([(i, text, None, 1, "x") for i, text in enumerate(texts)], DOCS)
    rows = {row.doc_id: row for row in license_scan.find_notices(docs).collect()}
    labels = [(sorted({m.label for m in rows[i].phrases}), sorted({m.label for m in rows[i].notices})) for i in range(len(texts))]
    assert labels == [(["apache"], ["apache"]), ([], ["cc-by-nc"]), ([], []), ([], []), ([], []), (["mit"], []), ([], ["mit"])]
    assert [match.start for match in rows[5].phrases] == [1, 200_003]
    assert license_scan.find_notices(docs.where("doc_id < 0")).collect() == []


# ---------------------------------------------------------------- whitening


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitening_equals_numpy(spark, weigh_copies):
    random_numbers = np.random.default_rng(4)
    vectors = random_numbers.integers(-300, 300, (80, 6)) @ random_numbers.integers(-3, 3, (6, 6)) + 5000
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 200, 0), vectors[:5]])
    rows = spark.createDataFrame([(i, x.tolist(), "extra") for i, x in enumerate(vectors)],
                                 "vec_id bigint, x array<bigint>, key string").repartition(5)
    found = {row.vec_id: row for row in whitening.whiten(rows, 3, weigh_copies).collect()}
    assert len(found) == len(vectors)
    fit = vectors if weigh_copies else np.unique(vectors, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    expected = (vectors - sums / n) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    actual = np.array([found[i].whitened for i in range(len(vectors))])
    assert np.allclose(np.abs(actual), np.abs(expected), atol=1e-8)
    assert [found[i].deviation for i in range(len(vectors))] == [int(((n * x - sums) ** 2).sum()) for x in vectors]
    assert found[0].n == n and found[0].identity_error < 1e-9
    assert np.allclose(found[0].explained, values[:-4:-1] / values.sum())


def test_odd_vectors(spark):
    def whitened(vectors, **options):
        rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, x array<bigint>")
        return {row.vec_id: row for row in whitening.whiten(rows, **options).collect()}

    assert whitened([]) == {}
    assert [row.whitened for row in whitened([[1, 2], [1, 2]]).values()] == [[], []]  # no variance, no components
    mixed = whitened([[], [3], [3, 0], [3, 4]])
    assert mixed[1].n == 4 and mixed[1].whitened == mixed[2].whitened != mixed[3].whitened
    huge = whitened([[2 ** 62], [0], [1]])
    assert huge[0].deviation is None and len(huge) == 3


def test_incomplete_embeddings_are_left_out(spark, tmp_path):
    inf, nan = float("inf"), float("nan")
    vectors = [None, [1.0, None], [nan, 1.0], [1.0, -inf], [0.5, 1.0], [-0.0, 2.0], [0.001, 2.0]]
    spark.createDataFrame([(i, vector, 1) for i, vector in enumerate(vectors)],
                          "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    assert {(row.vec_id, row.n) for row in rows} == {(4, 2), (5, 2), (6, 2)}  # 0.001 and 0 are the same fixed-point number
