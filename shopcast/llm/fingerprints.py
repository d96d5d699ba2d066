"""Document fingerprints by one-permutation minwise hashing, in DataFrame expressions only.

The hashes of a text's five-word shingles are cut into ``BINS`` equal ranges,
and each bin keeps its smallest. An empty bin takes the value of another one,
probing bins in an order that is its own but the same for all documents
(optimal densification), so two texts still agree in a bin with probability
equal to their shingle sets' Jaccard similarity. The fingerprint stores one
byte of each bin in hexadecimal.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 128
SHINGLE = 5
_VALUE_BITS = 56  # a bin's number takes the bits above
_EMPTY = (1 << _VALUE_BITS) - 1
_QUICK_PROBES = 6


def _probes() -> list[list[int]]:
    """For each probe, the bin that every bin looks at: line by line, all bins in random order."""
    rng = random.Random(20170806)
    orders = [rng.sample([b for b in range(BINS) if b != own], BINS - 1) for own in range(BINS)]
    return [list(line) for line in zip(*orders, strict=True)]


def _integers(values: list[int]) -> Column:
    """A literal array."""
    return F.from_json(F.lit(str(values)), "array<bigint>")


def _shingle_hashes(text: Column) -> Column:
    """One 63-bit hash a shingle; a text of fewer words is one shingle, one without words has none."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda w: F.xxhash64(w))
    # Shifted copies of the word hashes, zipped together, give every run of five words.
    positions = F.sequence(F.lit(0), F.greatest(F.size("_w") - SHINGLE, F.lit(0)))
    run = F.transform(positions, lambda i: F.xxhash64(*[F.get(F.col("_w"), i + k) for k in range(SHINGLE)]))
    return words, F.when(F.size("_w") == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(run, lambda h: F.shiftrightunsigned(h, 1))
    )


def add_fingerprint(docs, text: str = "text", name: str = "fingerprint"):
    """``docs`` with the fingerprint of ``text``: ``2 * BINS`` hexadecimal digits.

    Equal word sequences have equal fingerprints. Texts without words (null,
    empty or blank) get the fingerprint of ``BINS`` empty bins, all zeros.
    """
    words, hashes = _shingle_hashes(F.coalesce(text, F.lit("")))
    width = 63 - _VALUE_BITS
    assert BINS == 1 << width
    # One sentinel a bin sorts behind all hashes of its bin, so each bin has a first entry.
    sentinels = _integers([(b << _VALUE_BITS) | _EMPTY for b in range(BINS)])
    ordered = docs.withColumn("_w", words).withColumn("_s", F.sort_array(F.concat(hashes, sentinels))).drop("_w")
    heads = F.filter(
        "_s",
        lambda h, i: (i == 0)
        | (F.shiftright(h, _VALUE_BITS) != F.shiftright(F.get(F.col("_s"), F.greatest(i - 1, F.lit(0))), _VALUE_BITS)),
    )
    binned = ordered.withColumn("_b", F.transform(heads, lambda h: h.bitwiseAND(F.lit(_EMPTY)))).drop("_s")
    probes = _probes()

    def full(at: Column) -> Column:
        return F.nullif(F.get(F.col("_b"), at.cast("int")), F.lit(_EMPTY))

    tables = [_integers(line) for line in probes[:_QUICK_PROBES]]
    rest = F.from_json(F.lit(str([list(x) for x in zip(*probes[_QUICK_PROBES:], strict=True)])), "array<array<bigint>>")

    def filled(value: Column, own: Column) -> Column:
        further = F.get(F.filter(F.transform(F.get(rest, own), full), lambda v: v.isNotNull()), F.lit(0))
        return F.coalesce(F.nullif(value, F.lit(_EMPTY)), *[full(F.get(t, own)) for t in tables], further, F.lit(0))

    none = F.forall("_b", lambda v: v == _EMPTY)
    values = F.when(none, F.array_repeat(F.lit(0).cast("bigint"), BINS)).otherwise(F.transform("_b", filled))
    digits = F.transform(values, lambda v: F.lpad(F.hex(v.bitwiseAND(F.lit(255))), 2, "0"))
    return binned.withColumn(name, F.lower(F.array_join(digits, ""))).drop("_b")


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    Bins that differ still agree in their stored byte once in 256 times; the
    share of equal bins is corrected for that.
    """
    at = F.sequence(F.lit(0), F.lit(BINS - 1))
    equal = F.size(
        F.filter(at, lambda i: F.substring(F.col(a), 2 * i + 1, F.lit(2)) == F.substring(F.col(b), 2 * i + 1, F.lit(2)))
    )
    chance = 1 / 256
    return F.when(F.col(a) == F.col(b), F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance)))
