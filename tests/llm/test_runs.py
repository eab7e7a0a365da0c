"""Periodic runs against trying every period, on words made up for the test."""

import hashlib

import numpy as np
import pytest

from tidebook.llm import runs


def every_run(words, least):
    """Runs found by comparing all words with those each period further on."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(start + 1, end)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [3, 5, 12, 24])
def test_all_runs_are_found(least):
    random = np.random.default_rng(least)
    total = 0
    for _ in range(400):
        n = int(random.integers(0, 150))
        words = random.integers(0, int(random.integers(1, 5)), n)
        for _ in range(int(random.integers(0, 4)) if n > 10 else 0):
            period = int(random.integers(1, n // 3 + 1))
            start = int(random.integers(0, n - period))
            end = int(random.integers(start + period, n + 1))
            words[start:end] = np.resize(words[start:start + period], end - start)
        wanted = every_run(words.tolist(), least)
        assert runs.find_runs(words, least) == wanted
        total += len(wanted)
    assert total > 100


def test_long_texts_take_little_time():
    random = np.random.default_rng(1)
    assert runs.find_runs(np.zeros(500_000, np.int64)) == [(0, 500_000, 1)]
    assert runs.find_runs(np.resize(random.integers(0, 9000, 150_000), 500_000)) == [(0, 500_000, 150_000)]
    assert runs.find_runs(np.arange(500_000)) == []


def test_runs_are_cut_to_one_period_and_described(spark):
    cycle = "a b c " * 9
    docs = spark.createDataFrame(
        [(1, f"start {cycle}\n end", 0), (2, None, 0), (3, " \t", 0), (4, "x " * 23, 0), (None, "é ! " * 30, 0),
         (1, f"start {cycle}\n end", 0), (5, "x " * 30 + cycle, 0)], "doc_id long, text string, runs int")
    found = runs.collapse_runs(docs)
    got = sorted((r.doc_id or 0, r.text, [tuple(x) for x in r.runs]) for r in found.collect())
    assert got == [(0, "é !", [(0, 30, 1)]), (1, "start a b c end", [(1, 27, 3)]),
                   (1, "start a b c end", [(1, 27, 3)]), (2, "", []), (3, "", []), (4, ("x " * 23).strip(), []),
                   (5, "x a b c", [(0, 30, 1), (30, 27, 3)])]
    said = {r.doc_id: r for r in runs.describe_runs(found).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(said[5]) == (5, 2, 0, 30, 1, 30_000, digest("0,30,1\n30,27,3\n"), digest("x a b c"))
    assert tuple(said[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert runs.describe_runs(runs.collapse_runs(docs.limit(0))).count() == 0
