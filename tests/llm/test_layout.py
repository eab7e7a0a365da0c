"""Search, packing, mixing, archives and token files: brute-force versions and round trips."""

import base64
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidebook.llm import archive, coder, mixing, neighbours, packing, token_files, tokens

DOCS = "doc_id long, text string, ids string, position string"
TEXTS = ["Hello there, general.  Two  spaces", "", None, "naïve café\n\n new lines \t", "x" * 3000, "it's <|endoftext|> 12.5%",
         "İstanbul, İ. İ-İ ǅ!", "words and more words. " * 900, "ΑΣ ΑΣ 你好 　 wide", "Hello there, general.  Two  spaces"]


def tokenizer(name):
    definition = tokens.read_definition(tokens.tokenizer_path(name))
    plain = Tokenizer.from_str(definition)
    return definition, lambda text, end: [*plain.encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "x", "y") for i, t in enumerate(TEXTS)], DOCS)


def test_neighbours_reach_nine_in_ten_and_small_tables_are_complete(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(600, 24)).astype(np.float32)
    vectors[400:450] = vectors[0]                   # ties go to the smaller id
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 24, "x"), (902, [float("nan")] * 24, "x"), (None, rows[0][1], "x"), rows[7]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    found = neighbours.nearest(table.where("vec_id % 20 = 0"), table).collect()
    by, exact = {}, vectors.astype(float) @ vectors.astype(float).T
    for r in found:
        assert abs(r.score - exact[r.query_id, r.vec_id]) < 1e-9
        by.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
    hits = 0
    for q in range(0, 600, 20):
        best = [i for i in np.lexsort((np.arange(600), -np.round(exact[q], 9))) if i != q][:20]
        assert sorted(by[q]) == list(range(1, 21))
        hits += len(set(best) & set(by[q].values()))
    assert hits >= 0.9 * 30 * 20
    assert [by[0][r] for r in range(1, 21)] == list(range(400, 420))

    few = neighbours.nearest(table.where("vec_id = 3"), table.where("vec_id < 6")).collect()
    assert len(few) == 5 and 3 not in {r.vec_id for r in few}
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 64, "max_segments": 2, "max_loss": 40, "prompt": "ids"}])
def test_packing_keeps_every_id_once_within_all_limits(spark, docs, limits):
    definition, encode = tokenizer("byte_bpe_50k.json")
    pieces = packing.pack(docs, definition, **limits).collect()
    most, segments = limits.get("max_tokens", 1024), limits.get("max_segments", 64)
    for i, text in enumerate(TEXTS):
        ids = encode(text, 0)
        if "prompt" in limits:
            ids = encode("x", 0)[:-1] + ids
        own = sorted((p for p in pieces if p.doc_id == 3 * i), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for number in {p.sequence_id for p in pieces}:
        held = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in held] == [sum(q.length for q in held[:k]) for k in range(len(held))]
        assert sum(p.length for p in held) <= most and len(held) <= segments
        assert sum(p.loss_tokens for p in held) <= limits.get("max_loss", most)
    assert packing.pack(docs.limit(0), definition).count() == 0


def test_mixture_stays_within_one_block_of_the_weights(spark):
    rows = [(i, "a" if i % 3 else ("b" if i % 2 else None), "x") for i in range(600)] + [(None, "", "x"), (1, "a", "x")]
    table = spark.createDataFrame(rows, "doc_id long, source string, position string")
    weights = spark.createDataFrame([("a", 3), (None, 2), ("unused", 9)], "source string, weight int")
    found = mixing.mix(table, weights).orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(rows)))
    assert all(r.release <= r.position < r.deadline for r in found)
    # Until the empty-named source's only document is placed there are four sources, then three.
    start = next(i for i, r in enumerate(found) if r.row.source == "") // 7 * 7 + 7
    placed = {"a": 0, "b": 0, None: 0}
    for n, r in enumerate(found[start:start + 280], start=1):
        placed[r.row.source] += 1
        assert all(abs(placed[s] - n * w / 6) < 1 for s, w in (("a", 3), ("b", 1), (None, 2)))
    assert mixing.mix_documents(table).columns == table.columns
    assert mixing.mix(table.limit(0)).count() == 0


def test_packed_sequences_follow_the_mixture_over_several_files(spark, scratch_dir):
    """Later files are larger, so reading alone would begin with the last ones."""
    rows = [(i, "word " * (20 + i * 7 % 31), "hot" if i % 3 == 0 else f"s{i % 19}") for i in range(12_000)]
    filler = F.expr("array_join(transform(sequence(0, position div 500), x -> sha2(string(position * 99 + x), 256)), '')")
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    folder = os.path.join(scratch_dir, "mixed")
    mixed = mixing.mix(table).select("row.*", "position").withColumn("filler", filler)
    mixed.repartitionByRange(12, "position").sortWithinPartitions("position").write.parquet(folder)
    stored = spark.read.parquet(folder)
    assert [r.position for r in mixing.stored_order(stored).select("position").collect()] == list(range(len(rows)))

    pieces = corpus_pipeline.packed_sequences(spark, stored, "").where("start = 0").orderBy("sequence_id")
    packed = [rows[p.doc_id][2] == "hot" for p in pieces.select("doc_id").collect()]
    wanted = [r.source == "hot" for r in stored.orderBy("position").select("source").collect()]
    assert len(packed) == len(rows)
    # Packing chooses among that many waiting documents, so no beginning can differ by more.
    assert np.abs(np.cumsum(packed) - np.cumsum(wanted)).max() <= packing.WAITING


def test_archive_gives_back_every_record(spark, scratch_dir):
    pages = [(1, "http://a/", "same", 0), (2, None, "same", 0), (3, "http://b/\r\nX: y", "other", 0), (4, "u", None, 0),
             (5, "u", "", 0), (6, "u", "é" * 100_000, 0), (None, "u", "same", 0)]
    folder = os.path.join(scratch_dir, "archive")
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string, digest int"), folder)
    assert spark.read.parquet(folder + "/payloads").count() == 4
    index = {r.page_id: r for r in archive.read_index(spark, folder).collect()}
    records = {r.page_id: bytes(r.record) for r in archive.read_records(spark, folder).collect()}
    refers = {1: 2, None: 2, 4: 5}
    for page_id, _, html, _ in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if page_id in refers else "response"
        assert tuple(index[page_id]) == (page_id, len(payload), digest, kind, refers.get(page_id))
        head, block = records[page_id].split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert block.endswith(b"\r\n\r\n") and len(block) - 4 == int(fields[b"Content-Length"])
        assert kind == "revisit" or block[:-4].endswith(payload)


def test_archive_of_repeated_rows_and_of_none(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (2, "u", "same")],
                                  "page_id long, url string, html string")
    for name, table, want in [("repeated", pages, [(1, "revisit", 2), (2, "response", None), (2, "response", None)]),
                              ("empty", pages.limit(0), [])]:
        folder = os.path.join(scratch_dir, f"archive-{name}")
        archive.write_archive(table, folder)
        found = archive.read_index(spark, folder).select("page_id", "record_type", "refers_to").collect()
        assert sorted(map(tuple, found), key=str) == want


def test_archive_finds_a_head_that_does_not_fit(spark, scratch_dir):
    folder, damaged = (os.path.join(scratch_dir, f"archive-{name}") for name in ("whole", "damaged"))
    archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), folder)
    spark.read.parquet(folder + "/payloads").write.parquet(damaged + "/payloads")
    head = F.encode(F.replace(F.decode("head", "UTF-8"), F.lit("Length: 4"), F.lit("Length: 5")), "UTF-8")
    spark.read.parquet(folder + "/records").withColumn("head", head).write.parquet(damaged + "/records")
    with pytest.raises(Exception, match="does not fit"):
        archive.read_index(spark, damaged).collect()


def test_coder_round_trip_and_compression():
    random = np.random.default_rng(6)
    blocks = [random.integers(0, 50_000, 700), [], [7] * 3000, random.integers(0, 2**32 - 3, 500), [0, 2**32 - 3]]
    blocks = [np.array(b, np.uint32) for b in blocks]
    known, places = coder.Frequencies.count(np.concatenate(blocks))
    coded = coder.encode(np.split(places, np.cumsum([len(b) for b in blocks])[:-1]), known)
    back = coder.decode(coded, [len(b) for b in blocks], coder.Frequencies.from_bytes(known.to_bytes()))
    assert all(np.array_equal(a, b) for a, b in zip(blocks, back))
    assert len(coded[2]) < 200


def test_token_files_give_back_all_ids_in_document_order(spark, docs, scratch_dir):
    definition, encode = tokenizer("word_bpe_49k.json")
    folder = os.path.join(scratch_dir, "token_files")
    token_files.write_ids(docs, folder, definition)
    found = {r.doc_id: r for r in token_files.read_ids(spark, folder).collect()}
    start = 0
    for i, text in enumerate(TEXTS):
        ids = encode(text, 1)
        row = found[3 * i]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_damaged_segments_are_refused():
    data = bytearray(token_files.write_segment([4, None], [3, 2], np.arange(5, dtype=np.uint32), 1))
    assert token_files.read_segment(bytes(data))[0] == [4, None]
    data[-5] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_segment(bytes(data))
