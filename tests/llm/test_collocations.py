"""Phrases against a plain count of all word sequences. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from shopcast.llm.collocations import collocations


def _plain(docs, least: int, top: int):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    f[lang, tuple(words[i : i + k])] += 1
    candidates = {x: a for x, a in f.items() if len(x[1]) > 1 and a >= least}
    inside = {
        (lang, phrase[i : i + k])
        for (lang, phrase), a in candidates.items()
        for k in range(2, len(phrase))
        for i in range(len(phrase) - k + 1)
        if 100 * a >= 100 * f[lang, phrase[i : i + k]]
    }
    found = defaultdict(list)
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) not in inside:
            cuts = [(1000 * a * n[lang] // (f[lang, phrase[:k]] * f[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(phrase).encode(), f[lang, phrase[:k]], f[lang, phrase[k:]]))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
        for lang, rows in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    )


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(2)
    words = ["New", "york", "is", "a", "city", "é", "École", "x.y", "of", "in the", "good\tmorning", "to you", " ", "line\nend", "end,", "|"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += ["New York, New York! " * 30, "in the city of new york " * 200, None, "", " ", "日本 語 " * 50]
    docs = [(rng.choice(["en", "fr", None, "und", ""]), t) for t in texts]
    frame = spark.createDataFrame([(*d, -1, "clash") for d in docs], "lang string, text string, n long, phrase string")
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(map(tuple, collocations(frame, least=least, top=top).collect()))
        assert got and got == _plain(docs, least, top)


def test_nothing_frequent(spark):
    schema = "lang string, text string"
    assert collocations(spark.createDataFrame([], schema)).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two three")], schema)).count() == 0
