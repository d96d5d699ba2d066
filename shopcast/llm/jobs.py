"""Named corpus jobs: each reads the tables in a folder, applies one operator to all rows and reports per row."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.byte_pairs import decode, encode
from shopcast.llm.collocations import collocations
from shopcast.llm.filter_audit import audit_filters
from shopcast.llm.mixing import mix_sources
from shopcast.llm.near_duplicates import near_duplicate_classes
from shopcast.llm.neighbours import nearest
from shopcast.llm.packing import pack_documents
from shopcast.llm.quality import KEEP, score_quality
from shopcast.llm.repeated_passages import remove_repeated_passages
from shopcast.llm.sharding import assign_shards
from shopcast.llm.token_files import read_token_files, write_token_files
from shopcast.session import shared_dir


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one holds the same 50-word passage."""
    out = remove_repeated_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates, named for its smallest id."""
    return near_duplicate_classes(_read(spark, tables_dir, "documents").select("doc_id", "text"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's byte-pair ids and the text they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = decode(encode(_read(spark, tables_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the corpus's token-id files, which this job writes and reads back."""
    path = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(_read(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path, with_ids=False)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality by the weakly trained classifier, and whether it is kept."""
    scored = score_quality(
        _read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "labels")
    )
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP).alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, so that every source comes near its target."""
    mix = mix_sources(_read(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard, with shards cut to a limited size."""
    return assign_shards(_read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector."""
    return nearest(_read(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language's documents, in every order of the filters."""
    return audit_filters(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together most often compared with apart."""
    return collocations(_read(spark, tables_dir, "documents"))
