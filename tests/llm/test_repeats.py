"""Removed passages against looking every string up."""

from collections import Counter

import numpy as np
import pytest

from tidebook.llm import repeats


def without_repeats(texts, length):
    """For each text, which bytes are left when all strings are counted."""
    texts = [(t or "").encode() for t in texts]
    strings = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if strings[text[i:i + length]] > 1:
                gone[i:i + length] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int), [0]])))
        found.append((len(text), list(zip(edges[::2].tolist(), edges[1::2].tolist())),
                      bytes(np.frombuffer(text, np.uint8)[~gone])))
    return found


@pytest.mark.parametrize("length, together, part", [(200, 1000, 1 << 20), (30, 3, 1 << 20), (60, 1000, 97)])
def test_exactly_the_repeated_bytes_go(spark, monkeypatch, length, together, part):
    """Made-up texts share passages, lines, runs of one letter and whole copies."""
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", together)
    monkeypatch.setattr(repeats, "_PART", part)
    random = np.random.default_rng(length)
    letters = np.array(list("abcdefgh ijé好\n"))
    write = lambda n: "".join(random.choice(letters, n))
    shared = [write(n) for n in (length - 30, length, length + 1, 2 * length, 900)]
    texts = [None, "", "short", "a" * (length - 1), "b" * length, "c" * (length + 1), "c" * 1000, "ab" * 700]
    for _ in range(60):
        parts = [write(int(random.integers(0, 300)))]
        for _ in range(int(random.integers(0, 4))):
            parts += [shared[int(random.integers(len(shared)))], write(int(random.integers(0, 300)))]
        texts.append("".join(parts))
    texts += texts[20:24]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    rows[-1] = (None, texts[-1], 0)
    table = spark.createDataFrame([*rows, rows[30]], "doc_id long, text string, name int")
    got = {r.doc_id: (r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept))
           for r in repeats.remove_repeats(table, length).collect()}
    wanted = without_repeats([*texts, texts[30]], length)
    assert len(got) == len(rows)
    for (doc_id, _, _), expected in zip(rows, wanted):
        assert got[doc_id] == expected, doc_id
    assert repeats.remove_repeats(table.limit(0), length).count() == 0
