"""Near-duplicates of texts and vectors against comparing every pair."""

import re

import numpy as np
import pytest
import xxhash

from tidebook.llm import groups, pivots, simhash

DOCS = "doc_id long, text string, component_id long, `print` string"


def brute_components(ids, linked):
    """The smallest id reachable from each position."""
    name = list(range(len(ids)))
    for i, j in linked:
        a, b = name[i], name[j]
        name = [min(a, b) if n in (a, b) else n for n in name]
    smallest = {}
    for n, i in zip(name, ids):
        smallest[n] = min(smallest.get(n, i), i)
    return [smallest[n] for n in name]


def brute_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts():
    """Made-up texts: unrelated ones, copies with a changed word, and odd ones."""
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(random.choice(words, 300)) for _ in range(12)]
    copies = [b.replace(b.split()[at], "CHANGED", 1) for b in base[:6] for at in (3, 150, 280)]
    return [*base, *copies, *base[:2], "", None, " \t\n", "one two", "ONE two", "É é  x", "long " * 70_000]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in texts()[:-1]:
        assert simhash.fingerprint(text) & (2**64 - 1) == brute_fingerprint(text)


def test_simhash_groups_equal_comparing_all_pairs(spark):
    rows = list(enumerate(texts(), start=10))
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in rows], DOCS)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([brute_fingerprint(t) for _, t in rows], np.uint64)
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    want = brute_components([i for i, _ in rows], near)
    assert [found[i].component_id for i, _ in rows] == want
    assert [found[i].fingerprint for i, _ in rows] == [f"{p:016x}" for p in prints]


def test_dropping_near_duplicates_keeps_columns_and_one_of_each_group(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d", 5, "p"), (2, "a b c d", 6, "q"), (1, "a b c d", 5, "p"), (None, "a b c d", 7, "r"),
         (None, "e f g h", 8, "s"), (None, "e f g h", 8, "t"), (None, "E F  g h", 8, "u"), (None, "i j k l", 9, "v")], DOCS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [5, 8, 9]


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert pivots.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(1001, 1200)]
    found = groups.components(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()
    roots = {r.id: r.root for r in found}
    assert len(roots) == 301 + 200
    assert len({roots[i] for i in range(100, 401)}) == 1 == len({roots[i] for i in range(1000, 1200)})


@pytest.mark.parametrize("block", [1024, 8])
def test_vector_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(pivots, "BLOCK", block)
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 16))
    near = [c + 0.05 * random.normal(size=16) for c in centres for _ in range(12)]
    vectors = [v.astype(np.float32).tolist() for v in [*near, *random.normal(size=(60, 16)), near[0], near[0]]]
    rows = [(i, v, i % 2 if i > 40 else 0, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15,
           vectors[0][:8]]
    rows += [(500 + i, v, 0, "x") for i, v in enumerate(odd)] + [(600, vectors[0], None, "x"), rows[0]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string")
    found = pivots.near_duplicates(table).collect()
    assert len(found) == len(rows)

    unit = np.array(vectors, float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    component = brute_components(range(len(unit)), np.argwhere(linked))
    for row in found:
        want = (linked[row.vec_id].sum(), component[row.vec_id]) if row.vec_id < 500 else (0, row.vec_id)
        assert (row.n_links, row.component_id, row.kept) == (*want, row.vec_id == want[1])
