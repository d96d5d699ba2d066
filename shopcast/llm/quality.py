"""A document quality classifier trained on the votes of simple rules.

1. **Labellers.** Simple rules look at a text (shouting, symbols, repeated
   words, broken lines, insults ...) and vote reject, accept or nothing.
   Two of them look for abuse: one by a list of insults, one by words learnt
   from examples.
2. **Weak-label model.** Documents are good, garbled, repetitive or abusive.
   Expectation-maximisation over the counts of all vote patterns estimates how
   often each labeller rejects documents of each kind, and from that the
   probability that a document is bad.
3. **Scorer.** A logistic model over hashed features (a text's different words
   and its levels of the signals above) learns these probabilities from
   ``SAMPLE`` documents, and scores every document.

The vote counts come from the whole corpus (a few hundred patterns reach the
driver); only the scorer's training set is a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm import words as W

SAMPLE = 10_000
LABELLED = 20_000
STEM = 4
TYPICAL = 0.02  # share of the toxic examples that a word must occur in to be taken for an insult
FEATURE_BITS = 18
KEEP = 0.3  # documents of at least this quality are kept
CLEARLY = 5.0  # standard deviations from chance
LEAST_DOCUMENTS = 5  # documents of the sample that a feature must occur in to get a weight

# Insults that the abuse labeller looks for.
INSULTS = (
    "bastard clown coward cretin degenerate disgusting dumb filth fool freak garbage idiot imbecile "
    "jerk loser lowlife moron pathetic pig retard scum stupid trash ugly vermin worthless"
).split()

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.isin(np.arange(256), range(65, 91))
_CASED = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"])
_FOLDED = W._TABLE.copy()
_FOLDED[65:91] = _FOLDED[97:123]

# Signal, and the levels between which it takes on a new feature. The labellers vote by two of them.
LEVELS = (0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
SIGNALS = ("shouting", "symbols", "repeats", "bars", "marked", "insults", "learnt insults")
# The kind of bad document that each signal's labeller looks for: garbled, repetitive or abusive.
KIND = np.array([1, 1, 2, 1, 1, 3, 3])


def _cores(found: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word from its first to its last letter, in lower case, and which words have letters."""
    at = np.flatnonzero(_LETTER[found.data])
    low, high = np.searchsorted(at, found.start), np.searchsorted(at, found.end) - 1
    has = high >= low
    hashes = np.zeros(len(low), np.uint64)
    hashes[has] = W.stretch_hashes(_FOLDED[found.data], at[low[has]], at[high[has]] + 1)
    return hashes, has


def _stems(found: W.Words) -> np.ndarray:
    """Hash of each word's first ``STEM`` bytes from its first letter on (0: shorter words)."""
    at = np.flatnonzero(_LETTER[found.data])
    low = np.searchsorted(at, found.start)
    begin = at[np.minimum(low, len(at) - 1)] if len(at) else np.zeros(len(low), np.int64)
    whole = (begin >= found.start) & (begin + STEM <= found.end)
    out = np.zeros(len(low), np.uint64)
    out[whole] = W.stretch_hashes(_FOLDED[found.data], begin[whole], begin[whole] + STEM) ^ np.uint64(1)
    return out


def known_insults() -> np.ndarray:
    return _cores(W.find_words(pa.array([" ".join(INSULTS)])))[0]


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's smallest hash of three words in a row (or of all, if fewer), which near copies mostly share."""
    for block in W.blocks(batches, "text"):
        found = W.find_words(block.column("text"))
        hashes, at = found.hashes(), W.window_starts(found.first, 3)
        whole = W.stretch_hashes(hashes, found.first[:-1], found.first[1:])
        smallest = np.where(np.diff(found.first) < 3, whole, np.uint64(2**64 - 1))
        np.minimum.at(smallest, found.text_of[at], W.stretch_hashes(hashes, at, at + 3))
        columns = [*(block.column(n) for n in ("text", "toxic")), pa.array(smallest.view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["text", "toxic", "signature"])


def _words_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in W.blocks(batches, "text"):
        found = W.find_words(block.column("text"))
        toxic = block.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
        key = np.concatenate([_cores(found)[0], _stems(found)])
        row = np.tile(found.text_of, 2)
        order = np.lexsort((row, key))
        key, row = key[order], row[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
        fresh &= key != 0
        # The key 0 stands for the texts themselves.
        key = np.append(key[fresh], np.zeros(block.num_rows, np.uint64))
        row = np.append(row[fresh], np.arange(block.num_rows))
        word, number = np.unique(key, return_inverse=True)
        bad = np.bincount(number, toxic[row], len(word)).astype(np.int64)
        columns = [word.view(np.int64), bad, np.bincount(number, minlength=len(word)) - bad]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "clean"])


def learn_insults(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> np.ndarray:
    """Hashes of the words and word stems that many toxic documents use and hardly any other.

    ``labels`` has a ``toxic`` flag for some of the documents, by ``doc_id``;
    about ``labelled`` of them are read. Copies and most near copies count once,
    and a word must be in a share of ``TYPICAL`` of all toxic texts, so that
    copies of one text don't make insults of its rare words.
    """
    flagged = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, labelled / max(flagged.count(), 1))
    flagged = flagged.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    texts = docs.select("doc_id", "text").join(flagged, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    signed = texts.mapInArrow(_signed, "text string, toxic int, signature bigint")
    texts = signed.groupBy("signature").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).drop("signature")
    counted = texts.mapInArrow(_words_by_label, "word bigint, toxic bigint, clean bigint").groupBy("word")
    told = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    often = told.where((F.col("toxic") >= LEAST_DOCUMENTS) & ((F.col("clean") * 50 <= F.col("toxic")) | (F.col("word") == 0)))
    examples = F.sum(F.when(F.col("word") == 0, F.col("toxic"))).over(Window.partitionBy())
    rows = often.withColumn("examples", examples).where((F.col("word") != 0) & (F.col("toxic") >= TYPICAL * F.col("examples")))
    return np.array([r.word for r in rows.collect()], np.int64).view(np.uint64)


def signals(found: W.Words, insults: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The signals of each text, one column each, and the words' hashes (0: no letters).

    ``insults`` holds the listed and the learnt ones.
    """
    texts = len(found.first) - 1
    row, n = found.text_of, np.maximum(np.diff(found.first), 1)
    text_of_byte = np.repeat(np.arange(texts), np.diff(found.offsets))

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        return np.bincount(text_of_byte[kind[found.data]], minlength=texts)

    def share_of_words(which: np.ndarray) -> np.ndarray:
        return np.bincount(row[which], minlength=texts) / n

    cores, has = _cores(found)
    again = np.zeros(len(row), bool)
    again[1:] = has[1:] & (cores[1:] == cores[:-1]) & (row[1:] == row[:-1])
    listed, learnt = insults
    abusive = np.isin(cores, listed), np.isin(cores, learnt) | np.isin(_stems(found), learnt)
    last = found.data[found.end - 1] if len(row) else np.zeros(0, np.uint8)
    out = [
        bytes_of(_UPPER) / np.maximum(bytes_of(_CASED), 1),
        bytes_of(_SYMBOL) / np.maximum(np.diff(found.offsets), 1),
        share_of_words(again),
        share_of_words(~has),
        share_of_words(has & _SYMBOL[last]),
        *(np.minimum(np.bincount(row[which], minlength=texts) * 0.1, 1.0) for which in abusive),
    ]
    return np.stack(out, 1), cores


# From which value each signal speaks for rejection, and up to which one for acceptance (none: the insult
# rule says nothing about texts without insults).
REJECT = np.array([0.5, 0.05, 0.15, 0.1, 0.15, 0.1, 0.1])
ACCEPT = np.array([0.3, 0.02, 0.08, 0.05, 0.08, -1.0, -1.0])


def _votes(text: str, insults: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, text):
            levels, _ = signals(W.find_words(block.column(text)), insults)
            votes = np.where(levels >= REJECT, 2, np.where(levels <= ACCEPT, 1, 0))
            pattern, count = np.unique(votes @ 3 ** np.arange(len(SIGNALS)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(count)], ["pattern", "n"])

    return run


def labeller_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Estimate by expectation-maximisation from vote patterns (0 none, 1 accept, 2 reject) and their counts.

    Returns the probability that a document of each pattern is bad, and each
    labeller's rate of rejections among good documents and each bad kind (columns).
    """
    voted, reject = patterns > 0, patterns == 2
    # A labeller that only ever rejects says nothing by its silence, so its rate is that of all documents.
    voted = voted | ~(patterns == 1).any(axis=0)
    start = np.stack([~reject.any(axis=1), *(reject[:, KIND == k].any(axis=1) for k in range(1, KIND.max() + 1))], 1) + 0.05
    kind = start / start.sum(axis=1, keepdims=True)
    rates = np.zeros((patterns.shape[1], kind.shape[1]))
    for _ in range(rounds):
        mass = counts[:, None] * kind
        rates = np.clip((reject.T @ mass + 0.01) / (voted.T @ mass + 0.02), 1e-4, 1 - 1e-4)
        prior = np.clip(mass.sum(axis=0) / max(counts.sum(), 1), 1e-3, 1)
        log = np.log(prior) + reject @ np.log(rates) + (voted & ~reject) @ np.log(1 - rates)
        kind = np.exp(log - log.max(axis=1, keepdims=True))
        kind /= kind.sum(axis=1, keepdims=True)
    return 1 - kind[:, 0], rates


def _features(found: W.Words, insults: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hashed feature of each text's different words and signal levels, and the signals."""
    levels, cores = signals(found, insults)
    texts = len(levels)
    step = np.searchsorted(LEVELS, levels, "right")
    shapes = W.mix((np.arange(len(SIGNALS)) * 64 + step + 1).astype(np.uint64))
    named = cores != 0
    row = np.concatenate([found.text_of[named], np.repeat(np.arange(texts), len(SIGNALS))])
    feature = np.concatenate([cores[named], shapes.ravel()]) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique((row.astype(np.int64) << FEATURE_BITS) | feature.astype(np.int64))
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1), levels


def _training_rows(text: str, insults: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in W.blocks(batches, text):
            row, feature, levels = _features(W.find_words(block.column(text)), insults)
            votes = np.where(levels >= REJECT, 2, np.where(levels <= ACCEPT, 1, 0))
            at = np.searchsorted(row, np.arange(len(levels) + 1))
            cells = [feature[a:b].astype(np.int32).tobytes() for a, b in zip(at, at[1:], strict=False)]
            pattern = votes @ 3 ** np.arange(len(SIGNALS))
            yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(cells, pa.binary())], ["pattern", "features"])

    return run


def fit_scorer(rows: list[np.ndarray], bad: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of the hashed features and, last, the bias: logistic regression on the probabilities ``bad``.

    Only features that occur with bad documents clearly more or less often
    than chance get a weight, so rare words add no noise to long texts.
    """
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    if not len(rows):
        return weights
    feature = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in rows])
    count = np.bincount(feature, minlength=1 << FEATURE_BITS)
    share = np.clip(bad.mean(), 0.001, 0.999)
    surplus = np.bincount(feature, bad[row], 1 << FEATURE_BITS) - share * count
    telling = (count >= LEAST_DOCUMENTS) & (np.abs(surplus) > CLEARLY * np.sqrt(count * share * (1 - share)))
    row, feature = row[telling[feature]], feature[telling[feature]]
    used, feature, count = np.unique(feature, return_inverse=True, return_counts=True)
    bias = float(np.log(share / (1 - share)))
    w, speed = np.zeros(len(used)), np.zeros(len(used))
    # A bound on the curvature along each weight gives a step that can't overshoot.
    curve = 0.25 * count * max(1.0, 2 * len(row) / len(rows)) + 1.0
    for _ in range(rounds):
        margin = bias + np.bincount(row, w[feature], len(rows))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - bad
        speed = 0.9 * speed - (np.bincount(feature, error[row], len(used)) + 0.1 * w) / curve
        w += speed
        bias -= 0.5 * error.mean()
    weights[used], weights[-1] = w, bias
    return weights


def _scores(names: list[str], text: str, weights, insults: tuple[np.ndarray, np.ndarray]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = weights.value
        for block in W.blocks(batches, text):
            row, feature, _ = _features(W.find_words(block.column(text)), insults)
            margin = w[-1] + np.bincount(row, w[feature], block.num_rows)
            quality = 1 / (1 + np.exp(np.clip(margin, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(block.column(n) for n in names), pa.array(quality)], [*names, "quality"])

    return run


def train(docs: DataFrame, text: str, insults: tuple[np.ndarray, np.ndarray], sample_size: int = SAMPLE) -> np.ndarray:
    """Weights of the scorer, learnt from the votes on all ``docs`` and a hashed sample of about ``sample_size`` texts."""
    counted = docs.select(text).mapInArrow(_votes(text, insults), "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n"))
    found = {r.pattern: r.n for r in counted.collect()}
    pattern, counts = np.array(sorted(found), np.int64), np.array([found[k] for k in sorted(found)], float)
    bad, _ = labeller_model(pattern[:, None] // 3 ** np.arange(len(SIGNALS)) % 3, counts)
    share = min(1.0, sample_size / max(counts.sum(), 1))
    drawn = F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << 30)) < int(share * (1 << 30))
    # Equal texts are drawn together, so one of each is enough, and a large group of copies can't fill the sample.
    sample = docs.select(text).where(drawn).distinct().mapInArrow(_training_rows(text, insults), "pattern bigint, features binary")
    rows = sample.collect()
    chance = dict(zip(pattern.tolist(), bad, strict=True))
    return fit_scorer([np.frombuffer(r.features, np.int32) for r in rows], np.array([chance[r.pattern] for r in rows]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    text: str = "text",
    labelled: int = LABELLED,
    sample_size: int = SAMPLE,
) -> DataFrame:
    """``docs`` with ``quality``, the probability that a document is worth keeping.

    The scorer is trained on ``docs`` themselves, on about ``sample_size`` of
    them; about ``labelled`` of the ``labels`` only teach one of the abuse
    labellers its insults (see ``learn_insults``). Null and empty texts
    show none of the signals and score like ordinary short texts. A column
    named ``quality`` is replaced.
    """
    insults = known_insults(), np.zeros(0, np.uint64) if labels is None else learn_insults(docs, labels, labelled)
    kept = [f for f in docs.schema.fields if f.name != "quality"]
    names = [f.name for f in kept]
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text, insults, sample_size))
    schema = T.StructType([*kept, T.StructField("quality", T.DoubleType())])
    return docs.select(*names).mapInArrow(_scores(names, text, shared, insults), schema)
