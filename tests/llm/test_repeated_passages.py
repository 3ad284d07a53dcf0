"""Stretches of words that repeat themselves, against a search of every period."""

import random

import numpy as np

from cohortlens.llm import jobs, periodic_runs


def all_runs(words):
    """Start, length and smallest period of every run, found by trying each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i - start + period >= max(24, 3 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating_text(pick):
    """Made-up words, some stretches of which repeat."""
    words = [str(pick.randrange(pick.choice([1, 2, 60]))) for _ in range(pick.randrange(300))]
    for _ in range(pick.randrange(4) if words else 0):
        start, period = pick.randrange(len(words)), pick.randrange(1, 60)
        for i in range(start, min(len(words), start + pick.randrange(10, 300))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_those_of_every_period(spark):
    pick = random.Random(3)
    texts = [repeating_text(pick) for _ in range(300)]
    rows = [(i, " \n".join(words), "clash") for i, words in enumerate(texts)]
    got = periodic_runs.scan_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    total = 0
    for row in got:
        words = texts[row["doc_id"]]
        runs = all_runs(words)
        total += len(runs)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert len(got) == 300 and total > 50


def test_blocks_longer_than_a_transform(monkeypatch):
    monkeypatch.setattr(periodic_runs, "LONGEST_BLOCK", 16)
    pick = random.Random(4)
    for _ in range(60):
        words = repeating_text(pick)
        (row,) = periodic_runs._texts_with_runs([" ".join(words)])
        assert [tuple(r.values()) for r in row["runs"]] == all_runs(words)


def test_transform_gives_exact_products():
    pick = np.random.default_rng(1)
    for size in (16, 64, 256, 8192):
        a, b = (pick.integers(-30_000, 30_000, (2, size)).astype(float) for _ in range(2))
        product = periodic_runs.transform(periodic_runs._residue(periodic_runs.transform(a) * periodic_runs.transform(b)), -1)
        for place in (0, 1, size - 1):
            want = (a * b[:, (place - np.arange(size)) % size]).astype(int).sum(axis=1)
            assert ((want * size - product[:, place].astype(int)) % periodic_runs.PRIME == 0).all()


def test_very_long_texts():
    phrase = [str(i) for i in range(70_000)]
    rows = list(periodic_runs._texts_with_runs([" ".join(phrase * 3), " ".join(["again"] * 200_000)]))
    assert [tuple(r.values()) for r in rows[0]["runs"]] == [(0, 210_000, 70_000)]
    assert rows[1]["collapsed"] == "again"


def test_report_of_odd_rows(spark):
    rows = [(1, None), (2, " \n"), (3, "so " * 30 + "a b " * 15), (3, "x"), (None, "la " * 24)]
    report = jobs.repetition_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["n_words"]): (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in report}
    nothing = (0, None, None, None, None)
    assert got == {
        (1, 0): nothing, (2, 0): nothing, (3, 60): (2, 0, 30, 1, 30_000), (3, 1): nothing, (None, 24): (1, 0, 24, 1, 24_000),
    }
    assert jobs.repetition_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
