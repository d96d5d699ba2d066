"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopcast.llm import byte_pairs, components, near_duplicates, neighbours, token_counts
from shopcast.llm.components import connected_components
from shopcast.llm.fingerprints import add_fingerprint, likeness
from shopcast.llm.mixing import mix_sources, mixed_documents
from shopcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from shopcast.llm.neighbours import nearest
from shopcast.llm.quality import KEEP, score_quality
from shopcast.llm.range_coder import compress, decompress
from shopcast.llm.repeated_passages import remove_repeated_passages
from shopcast.llm.sharding import assign_shards
from shopcast.llm.token_files import read_token_files, write_token_files

COLUMNS = "doc_id long, text string, source string, size long, id string"
ODD = [None, "", " \n\t ", "one", "two  words", "x" * 3000, "é 日本 😀   don't", "tab\tand\x0bvertical"]


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, shared = _prose(1, 200), _prose(2, 70)
    near = [*base]
    near[100] = "changed"
    rows = [*ODD, " ".join(base), " ".join(near), " ".join(base), " ".join(_prose(3, 90) + shared), " ".join(shared + _prose(4, 90))]
    return [(i, t, None if i % 5 == 0 else f"s{i % 3}", -1, "clash") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _ranks(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _plain(path: str) -> tiktoken.Encoding:
    pattern = byte_pairs.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    return tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


def test_repeated_passages_match_brute_force(docs, empty, texts):
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in texts}
    first = {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert (got[i].text or "").split() == " ".join(x for k, x in enumerate(w) if k not in gone).split()
    assert got[0].text is None and got[8].id == "clash"
    assert remove_repeated_passages(empty).count() == 0


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: 8 if i in (8, 9, 10) else i for i in range(13)}
    assert near_duplicate_classes(empty).count() == 0


def test_near_duplicates_with_a_repeated_line(spark):
    base = _prose(9, 600)
    rows = [(1, " ".join(base)), (2, " ".join(base + base[300:310] * 100)), (3, " ".join(_prose(10, 600)))]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(_prose(seed, 200)) for seed in (11, 12, 13))
    rows = [(2, a + " end"), (1, a), (1, a), (None, a), (None, b), (None, b), (1, c), (3, None), (4, None)]
    got = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (None, b), (1, c), (3, None), (4, None)], key=str)


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "x long, y long")
    got = {r.id: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_components_of_random_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] * 2 + [(7, 7)]
    expected = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in expected:
        for x, y in links:
            if x != y:
                expected[x] = expected[y] = min(expected[x], expected[y])
    rows = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert sorted((r.id, r.component) for r in rows) == sorted(expected.items())


def test_a_step_to_components_shuffles_only_the_edges_and_their_minima(spark):
    edges = spark.createDataFrame([(2, 1), (3, 2)], "x long, y long")
    for step in (components._to_smallest, components._from_greatest):
        assert step(edges)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def test_merges_of_long_words_match_the_library():
    path = _ranks("byte_bpe_multi_50k.tiktoken")
    rng = random.Random(7)
    words = ["a" * 3000, "x", "日本語" * 300, "".join(rng.choice("etaoinshrdlucmé") for _ in range(5000))]
    for word in words:
        assert byte_pairs.merge_long(word.encode(), byte_pairs.read_ranks(path)) == _plain(path).encode_ordinary(word)


def test_merges_of_many_words_match_the_library():
    path = _ranks("byte_bpe_multi_50k.tiktoken")
    ranks, plain, rng = byte_pairs.read_ranks(path), _plain(path), random.Random(8)
    words = ["".join(rng.choice("etaoinshrdlucmé日") for _ in range(rng.randint(1, 21))) for _ in range(2000)]
    words = [w for w in words if w.encode() not in ranks]
    got = {i: row for at, ids in byte_pairs.Merges(ranks).merge([w.encode() for w in words]) for i, row in zip(at, ids.tolist())}
    assert [got[i] for i in range(len(words))] == [plain.encode_ordinary(w) for w in words]


def test_byte_pairs_take_one_pass_and_any_rank(docs, scratch):
    ranks = {**{bytes([b]): b for b in range(256)}, b"on": 60_000, b"one": 70_000}
    path = os.path.join(scratch, "ranks")
    with open(path, "wb") as f:
        f.writelines(base64.b64encode(token) + b" %d\n" % rank for token, rank in ranks.items())
    coded = byte_pairs.encode(docs, path)
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "transform(" not in plan  # no table of merges travels with the tasks
    assert [r.ids for r in coded.where("doc_id = 3").collect()] == [[70_000]]


def test_byte_pairs_match_the_library(docs, empty, texts):
    path = _ranks("byte_bpe_multi_50k.tiktoken")
    plain = _plain(path)
    for r in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect():
        text = texts[r.doc_id][1] or ""
        assert list(r.ids) == plain.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert byte_pairs.encode(empty, path).count() == 0


def test_token_counts_follow_edits(docs, texts):
    path = _ranks("byte_bpe_50k.tiktoken")
    plain, rng = _plain(path), random.Random(5)
    ranks = byte_pairs.read_ranks(path)
    counter = token_counts.Counter(ranks)
    text = " ".join(_prose(6, 800))
    tree = token_counts.Tree(*counter.leaves(text))
    for _ in range(300):
        at, length, new = rng.randint(0, len(text)), rng.randint(0, 30), rng.choice(["", " ", "'", "ll", "\n\n", " new words", "é" * 300])
        tree, text, _ = token_counts.edit(tree, text, at, length, new, counter)
        assert tuple(tree.sums[1]) == (len(text), len(plain.encode_ordinary(text)))
    edits = docs.withColumn("edits", F.expr("array(struct(1 as start, 2 as length, 'new' as text), null)"))
    for r in token_counts.apply_edits(token_counts.build_trees(edits, path), path).collect():
        old = texts[r.doc_id][1] or ""
        assert r.text == old[:1] + "new" + old[3:] and r.n_tokens_edited == len(plain.encode_ordinary(r.text))


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 700, 20_000):
        for ids in (rng.integers(0, 50_257, n), np.minimum(rng.zipf(1.3, n), 50_256), np.full(n, 2)):
            assert (decompress(compress(ids, 50_257)) == ids).all()
    block = bytearray(compress(np.arange(2000), 50_257))
    block[-700] ^= 1
    with pytest.raises(ValueError):
        decompress(bytes(block))


def test_token_files_round_trip(spark, docs, empty, texts, scratch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_ranks("byte_bpe_50k.json"))
    write_token_files(docs, f"{scratch}/a", _ranks("byte_bpe_50k.json"))
    start = 0
    for r in sorted(read_token_files(spark, f"{scratch}/a").collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(texts[r.doc_id][1] or "", add_special_tokens=False).ids, 2]
        assert (r.start, list(r.ids)) == (start, ids)
        start += len(ids)
    write_token_files(empty, f"{scratch}/b", _ranks("byte_bpe_50k.json"))
    assert read_token_files(spark, f"{scratch}/b").count() == 0


def test_mix_comes_near_its_targets(spark, empty):
    rows = [(i, " ".join(_prose(i, 20)), ["a", "b", "c", None][min(i % 7, 3)], 0, "") for i in range(700)]
    frame = spark.createDataFrame(rows, COLUMNS)
    mix = mix_sources(frame).toPandas()
    by = mix.assign(taken=mix["size"] * mix.copies).groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert abs(by.target.sum() - mix["size"].sum()) < 1e-6 and (by.taken - by.target).abs().max() <= 20
    assert mix.copies.max() <= 3 and len(mix) == 700
    assert mixed_documents(frame).count() == mix.copies.sum()
    unnamed = frame.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    mixed = mixed_documents(unnamed)
    assert mixed.columns == frame.columns and mixed.count() == mix_sources(unnamed).agg(F.sum("copies")).first()[0]
    assert mix_sources(empty).count() == 0


def test_fingerprints_estimate_similarity(spark, docs):
    base, other = _prose(7, 400), _prose(8, 400)
    rows = [(" ".join(base), " ".join(base[:k] + other[k:])) for k in (0, 100, 200, 300, 400)]
    frame = add_fingerprint(add_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "p"), "b", "q")
    for r in frame.withColumn("near", likeness("p", "q")).collect():
        grams = [{tuple(t.split()[i : i + 5]) for i in range(396)} for t in (r.a, r.b)]
        assert abs(r.near - len(grams[0] & grams[1]) / len(grams[0] | grams[1])) < 0.15
    prints = {r.doc_id: r.fingerprint for r in add_fingerprint(docs).collect()}
    assert prints[0] == prints[1] == prints[2] == "0" * 256 and prints[8] == prints[10] != prints[9]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 8)))]
    vectors += [(300 + i, [1.0] * 8) for i in range(60)]
    odd = [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1101, [None] * 8)]
    got = nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).toPandas()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors}
    for q in range(0, 360, 50):
        want = sorted((i for i in unit if i != q), key=lambda i: (-round(float(unit[i] @ unit[q]), 12), i))[:5]
        assert got[got.query_id == q].sort_values("rank").vec_id.tolist() == want
    assert set(got.query_id) == set(range(0, 360, 50))


def test_nearest_vectors_of_a_table_with_many_leaves(spark, monkeypatch):
    # Small leaves stand for a large table: 160 of them hold a small part of it.
    monkeypatch.setattr(neighbours, "LEAF", 8)
    rows = np.random.default_rng(3).standard_normal((6000, 32))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(frame).collect()}
    want = {(q, int(i)) for q in range(0, 6000, 50) for i in np.argsort(-(rows @ rows[q]))[1:6]}
    assert len(got & want) > 0.9 * len(want)


def test_shards_fit_their_limit(docs, empty):
    shards = assign_shards(docs, limit=2000).toPandas()
    assert sorted(shards.doc_id) == list(range(13))
    sums = shards.groupby("shard").agg({"n_bytes": "sum", "shard_bytes": "first", "doc_id": "count"})
    assert (sums.n_bytes == sums.shard_bytes).all() and ((sums.n_bytes <= 2000) | (sums.doc_id == 1)).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert assign_shards(empty).count() == 0


def test_classifier_on_held_out_labels(spark, mid_dir, docs, empty):
    documents, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    told = labels.where("doc_id % 2 = 0")
    held = score_quality(documents, told).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    good = (held["quality"].iloc[:, 1] == 1) & (held.toxic == 0) if held.columns.duplicated().any() else None
    if good is None:
        pytest.fail("labels and scores should both have a quality column")
    kept = held["quality"].iloc[:, 0] >= KEEP
    assert kept[good].mean() > 0.97 and kept[held["quality"].iloc[:, 1] == 0].mean() < 0.15
    assert score_quality(docs).count() == 13 and score_quality(empty).count() == 0


def test_signing_a_large_batch_takes_little_memory():
    texts = [" ".join(f"word{(i * 37 + j * j) % 5000}" for j in range(300)) for i in range(800)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(800)), "text": texts})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in near_duplicates._signatures("id", "text")([batch])) == 800
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
