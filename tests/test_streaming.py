"""Streaming jobs over a feed that arrives in several files, with a restart midway.

The feed is the smallest test table cut into loaded_at ranges, so late
records arrive in later micro-batches than the records of their month.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shopcast.operators.filters import TWO_WAY_SPLIT, split_by_date
from shopcast.plans import features as ft
from shopcast.plans.ingest import quarantined_sales, typed_sales
from shopcast.sources.tables import RetailTables
from shopcast.streaming import features as sft
from shopcast.streaming import ingest as sing
from shopcast.streaming import split as ssp

PARTS = 4


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return RetailTables.load(spark, small_dir)


@pytest.fixture(scope="module")
def cuts(spark, tables):
    bounds = (
        tables.sales.select(F.col("loaded_at").cast("double").alias("t"))
        .approxQuantile("t", [i / PARTS for i in range(1, PARTS)], 0.0)
    )
    return bounds


def _land(spark, tables, cuts, landing: str, parts: range) -> None:
    """Append feed parts (loaded_at ranges) to the landing folder, one write per part."""
    t = F.col("loaded_at").cast("double")
    edges = [float("-inf"), *cuts, float("inf")]
    for i in parts:
        part = tables.sales.where((t > edges[i]) & (t <= edges[i + 1])) if i else tables.sales.where(t <= edges[1])
        part.coalesce(1).write.mode("append").parquet(landing)


def test_ingest_stream_with_restart(spark, tables, cuts, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(spark, tables, cuts, landing, range(0, 2))
    sing.ingest_stream(spark, landing, out, max_files_per_trigger=1)
    _land(spark, tables, cuts, landing, range(2, PARTS))
    sing.ingest_stream(spark, landing, out, max_files_per_trigger=1)
    sing.ingest_stream(spark, landing, out, max_files_per_trigger=1)  # nothing new: no change
    assert _multiset(sing.read_clean(spark, out)) == _multiset(typed_sales(tables.sales))
    got_q = sing.read_quarantine(spark, out)
    assert _multiset(got_q) == _multiset(quarantined_sales(tables.sales))
    batches = spark.read.parquet(os.path.join(out, "clean")).select("batch_id").distinct().count()
    assert batches >= PARTS


def test_split_stream_with_restart(spark, tables, cuts, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(spark, tables, cuts, landing, range(0, 3))
    ssp.split_stream(spark, landing, out, max_files_per_trigger=1)
    _land(spark, tables, cuts, landing, range(3, PARTS))
    ssp.split_stream(spark, landing, out, max_files_per_trigger=1)
    assert _multiset(ssp.read_split(spark, out)) == _multiset(split_by_date(tables.sales, TWO_WAY_SPLIT))


def test_feature_stream_with_late_rows(spark, tables, cuts, scratch):
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _land(spark, tables, cuts, landing, range(0, 2))
    sft.monthly_features_stream(spark, landing, out, tables.products, tables.categories, max_files_per_trigger=1)
    _land(spark, tables, cuts, landing, range(2, PARTS))
    sft.monthly_features_stream(spark, landing, out, tables.products, tables.categories, max_files_per_trigger=1)
    got = sft.read_features(spark, out)
    want = ft.monthly_features(tables.sales, tables.products, tables.categories)
    g = {(r[0], r[1], r[2]): tuple(r)[3:] for r in got.collect()}
    w = {(r[0], r[1], r[2]): tuple(r)[3:] for r in want.collect()}
    assert g.keys() == w.keys()
    for k, v in w.items():
        gv = g[k]
        assert gv[0] == v[0] and gv[1:3] == v[1:3] and gv[4:] == v[4:]
        assert (gv[3] is None and v[3] is None) or abs(gv[3] - v[3]) <= 1e-9 * max(1.0, abs(v[3]))


def _drop_last_commit(checkpoint: str) -> int:
    """Forget that the last micro-batch finished, as after a stop between its write and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return last


def test_replayed_batches_write_nothing_twice(spark, tables, cuts, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, tables, cuts, landing, range(0, PARTS))
    ing_out, feat_out = os.path.join(scratch, "ingest"), os.path.join(scratch, "features")
    sing.ingest_stream(spark, landing, ing_out, max_files_per_trigger=1)
    sft.monthly_features_stream(spark, landing, feat_out, tables.products, tables.categories, max_files_per_trigger=1)
    clean_before = _multiset(sing.read_clean(spark, ing_out))
    feats_before = _multiset(sft.read_features(spark, feat_out))
    assert _drop_last_commit(os.path.join(ing_out, "_checkpoint")) == PARTS - 1
    assert _drop_last_commit(os.path.join(feat_out, "_checkpoint")) == PARTS - 1
    sing.ingest_stream(spark, landing, ing_out, max_files_per_trigger=1)
    sft.monthly_features_stream(spark, landing, feat_out, tables.products, tables.categories, max_files_per_trigger=1)
    assert _multiset(sing.read_clean(spark, ing_out)) == clean_before
    assert _multiset(sft.read_features(spark, feat_out)) == feats_before
    assert os.path.exists(os.path.join(ing_out, "_checkpoint", "commits", str(PARTS - 1)))
