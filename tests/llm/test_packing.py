"""Packing into sequences: exact places, few sequences, odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopcast.llm.packing import best_fit, cross, evolve, fewest, pack_documents

CAPACITY = 64


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = "Café isn't the END-of, it; 12.5% of naïve   readers\n\nsaw  日本語 and <|endoftext|> here".split(" ")
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    return [None, "", " \t\n", "x" * 5000, " ".join(words * 40), *made, *made[:5]]


def test_pieces_are_exact_and_fill_sequences(spark, tokenizer_path):
    texts = _texts()
    rows = [(i if i != 7 else None, t, -1, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long, row string")
    got = pack_documents(docs, tokenizer_path, capacity=CAPACITY).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    plain.encode_special_tokens = True
    want, tokens = set(), 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        tokens += len(ids)
        for k, start in enumerate(range(0, len(ids), CAPACITY)):
            piece = ids[start : start + CAPACITY]
            want.add((i if i != 7 else None, k, start, len(piece), zlib.crc32(piece.tobytes())))
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= CAPACITY
    assert len(places) <= tokens / CAPACITY + 2


def test_no_documents(spark, tokenizer_path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0


def test_several_rounds_of_groups(spark, tokenizer_path, monkeypatch):
    monkeypatch.setattr("shopcast.llm.packing.GROUP", 40)
    rows = [(i, t) for i, t in enumerate(_texts())]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_path, capacity=CAPACITY).toPandas()
    filled = got.groupby("sequence_id")["length"].sum()
    assert got["doc_id"].nunique() == len(rows) and not got.duplicated(["doc_id", "piece"]).any()
    assert filled.max() <= CAPACITY and len(filled) <= 1.03 * got["length"].sum() / CAPACITY


def _fewest_by_search(sizes: list[int], capacity: int) -> int:
    """Smallest number of bins, by trying every place of every item."""
    best = len(sizes)

    def place(k: int, bins: tuple[int, ...]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[k] <= capacity:
                place(k + 1, (*bins[:b], bins[b] + sizes[k], *bins[b + 1 :]))
        place(k + 1, (*bins, sizes[k]))

    place(0, ())
    return best


def test_evolution_reaches_the_optimum_of_small_cases():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sizes = np.sort(rng.integers(1, 20, 9))[::-1]
        optimum = _fewest_by_search(sizes.tolist(), 20)
        assert fewest(sizes, 20) <= optimum
        assert evolve(sizes, [], 20, rng)[0].max() + 1 == optimum


def test_evolution_beats_best_fit():
    rng, founded, evolved = np.random.default_rng(0), 0, 0
    for _ in range(20):
        sizes = np.sort(rng.integers(20, 50, 60))[::-1]
        founded += best_fit(sizes, np.arange(60), np.zeros(60, np.int64), 100).max() + 1
        evolved += evolve(sizes, [], 100, rng)[0].max() + 1
    assert evolved < founded


def test_a_child_keeps_every_item_once():
    rng = np.random.default_rng(1)
    sizes = np.sort(rng.integers(1, 60, 200))[::-1]
    nowhere = np.zeros(200, np.int64)
    mother, father = (best_fit(sizes, rng.permutation(200), nowhere, 64) for _ in range(2))
    child = cross(mother, father, sizes, 64, rng)
    assert len(child) == 200 and np.bincount(child, sizes).max() <= 64 and (np.bincount(child) > 0).all()
