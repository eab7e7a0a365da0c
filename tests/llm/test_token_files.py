"""Files of token ids: what is written comes back, in little space."""

import numpy as np
import pytest

from tidebook.llm import coder, token_files


def coded_and_back(ids, cuts):
    known, places = coder.Frequencies.count(ids)
    blocks = np.split(places, cuts)
    coded = coder.encode(blocks, known)
    found = coder.decode(coded, [len(b) for b in blocks], coder.Frequencies.from_bytes(known.to_bytes()))
    assert [f.tolist() for f in found] == [b.tolist() for b in np.split(ids, cuts)]
    return sum(map(len, coded)) * 8


@pytest.mark.parametrize("ids", [
    np.full(5000, 7), np.arange(5000), np.tile(np.arange(90), 60), np.array([2**32 - 1]), np.zeros(0, int),
    np.random.default_rng(1).zipf(1.2, 9000) % 2**31,
], ids=["one id", "all different", "repeats", "single", "none", "many rare"])
def test_blocks_of_any_length_come_back(ids):
    coded_and_back(ids.astype(np.uint32), [c for c in (1, 1, 40, 2088, 2120) if c <= len(ids)])


def test_ids_without_context_take_hardly_more_than_their_entropy():
    chances = 1 / np.arange(1, 2001)
    chances /= chances.sum()
    ids = np.random.default_rng(2).choice(2000, 200_000, p=chances).astype(np.uint32)
    shares = np.bincount(ids) / len(ids)
    entropy = -(shares[shares > 0] * np.log2(shares[shares > 0])).sum() * len(ids)
    assert coded_and_back(ids, range(coder.BLOCK_IDS, len(ids), coder.BLOCK_IDS)) < 1.02 * entropy


def test_repeated_passages_take_little_space():
    ids = np.tile(np.random.default_rng(3).integers(0, 40_000, 200), 10).astype(np.uint32)
    assert coded_and_back(ids, []) < 4 * len(ids)


def test_a_damaged_block_is_found():
    ids = np.random.default_rng(4).integers(0, 900, 5000).astype(np.uint32)
    data = token_files.write_segment([3, None], [4000, 1000], ids, 1)
    doc_ids, counts, found = token_files.read_segment(data)
    assert (doc_ids, counts.tolist(), found.tolist()) == ([3, None], [4000, 1000], ids.tolist())
    # Deliberately corrupted for the test.
    for damaged in (data[:-900] + bytes(200) + data[-700:], data[:-900] + b"\xff" * 900):
        with pytest.raises(ValueError, match="damaged"):
            token_files.read_segment(damaged)
