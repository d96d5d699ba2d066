"""The filter audit against a plain count over all orders. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

from shopcast.llm.filter_audit import Diagram, audit_filters, swaps


def _plain(docs, labels):
    marks = {i: (quality == 1, toxic == 1) for i, quality, toxic in labels}
    first: dict[str, int] = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", i), i)
    parts = defaultdict(list)
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts[lang or ""].append(({f for f, bad in failed.items() if bad}, *marks.get(i, (False, False))))
    out = []
    for part, rows in parts.items():
        share, steps = Counter(), []
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for step, f in enumerate(order, 1):
                removed = [r for r in left if f in r[0]]
                redundant = sum(f in r[0] for r in gone)
                left, gone = [r for r in left if f not in r[0]], gone + removed
                share[f] += len(removed)
                alone, good, toxic = sum(r[0] == {f} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed)
                steps.append((part, "".join(order), step, len(left), len(removed), redundant, alone, good, toxic))
        out += [(*s, share[s[1][s[2] - 1]]) for s in steps]
    return sorted(out)


def test_audit_matches_a_plain_count(spark):
    long, poor = " ".join(f"word{i}" for i in range(250)), "again " * 300
    texts = [None, "", " ", long, long, long + " $", long.upper(), poor, poor, poor + "#", "Short Text", "é" * 40 + "A", long + " é"]
    docs = [(i, t, [None, "en", "de", ""][i % 4], -1, "clash") for i, t in enumerate(texts * 3)]
    labels = [(i, [1, 0, None][i % 3], i % 2) for i in range(0, 30)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, n long, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(frame, marks).collect())) == _plain(docs, labels)


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (2, "a", "x")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.removed, r.kept) for r in rows] == [(1, 4)]
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_swaps_visit_every_order_once():
    diagram = Diagram({0b01011: (3,), 0b00100: (2,)}, 5)
    seen = [tuple(diagram.order)]
    for level in swaps(5):
        diagram.swap(level)
        seen.append(tuple(diagram.order))
    assert len(seen) == len(set(seen)) == 120
