"""The corpus pipeline as a whole, and the quality classifier on copies."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopcast.llm.quality import KEEP, score_quality


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return [spark.read.parquet(os.path.join(mid_dir, f"{t}.parquet")) for t in ("documents", "labels")]


def test_every_stage_keeps_most_documents(spark, mid_dir, tables):
    docs, labels = tables
    kept = [docs.count()]
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).checkpoint()
        assert docs.columns == columns
        kept.append(docs.count())
    everything, good, single, cut, mixed = kept
    assert 0.6 * everything < good < everything
    assert 0.6 * good < single < good
    assert cut == single and 0.3 * cut < mixed
    clean = labels.where("quality = 1 and toxic = 0").join(tables[0], "doc_id")
    first = corpus_pipeline.keep_good(spark, tables[0], mid_dir)
    assert clean.join(first, "doc_id", "left_anti").count() <= 0.02 * clean.count()


def test_run_returns_token_ids(spark, mid_dir):
    out = corpus_pipeline.run(spark, mid_dir)
    assert out.columns == ["doc_id", "source", "ids"]
    assert out.where("size(ids) > 0").count() > 300


def test_copies_do_not_change_what_is_kept(tables):
    def copied(table):
        number = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("copy")
        return table.select(number, "*").withColumn("doc_id", F.col("doc_id") * 5 + F.col("copy"))

    docs, labels = tables
    docs = docs.select("doc_id", "text")
    near = copied(docs).select("doc_id", F.concat("text", F.lit(" copy"), "copy").alias("text"))
    share = [
        score_quality(d, told).agg(F.avg((F.col("quality") >= KEEP).cast("int"))).first()[0]
        for d, told in ((docs, labels), (near, copied(labels)))
    ]
    assert share[0] > 0.6 and abs(share[0] - share[1]) < 0.05
