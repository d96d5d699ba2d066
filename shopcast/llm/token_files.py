"""Writing a corpus as compressed token-id files, and reading it back.

Documents are range-partitioned by id. Each task encodes its texts, closes a
block after about ``BLOCK_TOKENS`` ids and writes it as one row of a Parquet
file: ``part`` and ``block`` (their order is that of the ids), ``n_tokens``,
``documents`` (ids and lengths) and ``payload`` (see ``range_coder``). Blocks
can be read in any order and by any number of tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopcast.llm.chunk_coder import chunk_coder
from shopcast.llm.chunks import int_lists
from shopcast.llm.range_coder import compress, decompress
from shopcast.llm.words import blocks

BLOCK_TOKENS = 1 << 21
TEXT_BLOCK = 16 << 20
END = 2
SCHEMA = "part int, block int, n_tokens bigint, documents binary, payload binary"


def _write_blocks(tokenizer_json, alphabet: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = chunk_coder(tokenizer_json.value)
        part, number = TaskContext.get().partitionId(), 0
        for block in blocks(batches, "text", TEXT_BLOCK):
            doc_ids = block.column("doc_id").to_numpy(zero_copy_only=False)
            ids, at = coder.encode(block.column("text"), END)
            lengths, ends = np.diff(at), at[1:]
            row = 0
            while row < len(doc_ids):
                begin = ends[row] - lengths[row]
                upto = max(row + 1, int(np.searchsorted(ends, begin + BLOCK_TOKENS, "right")))
                documents = np.stack([doc_ids[row:upto], lengths[row:upto]]).astype("<i8").tobytes()
                payload = compress(ids[begin : ends[upto - 1]], alphabet)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([number], pa.int32()),
                        pa.array([ends[upto - 1] - begin], pa.int64()),
                        pa.array([zlib.compress(documents, 1)], pa.binary()),
                        pa.array([payload], pa.binary()),
                    ],
                    ["part", "block", "n_tokens", "documents", "payload"],
                )
                row, number = upto, number + 1

    return run


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of all ``docs`` in ascending order of their integer id.

    A null text counts as empty and yields only the end id. Rows without an id
    have no place in the order and are left out. Repeated ids stay repeated.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    alphabet = Tokenizer.from_str(definition).get_vocab_size()
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write_blocks(shared, alphabet), SCHEMA).write.option("compression", "none").parquet(path)


def _read_blocks(with_ids: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids = decompress(batch.column("payload")[k].as_py())
                documents = zlib.decompress(batch.column("documents")[k].as_py())
                doc_ids, lengths = np.frombuffer(documents, "<i8").reshape(2, -1)
                ends = np.append(0, np.cumsum(lengths))
                raw = memoryview(ids.astype("<u4")).cast("B")
                checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
                columns = {
                    "doc_id": pa.array(doc_ids),
                    "start": pa.array(ends[:-1] + batch.column("before")[k].as_py()),
                    "n_tokens": pa.array(lengths),
                    "ids_crc32": pa.array(checks, pa.int64()),
                }
                if with_ids:
                    columns["ids"] = int_lists(ids, ends)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32`` and its ``ids``."""
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.select("part", "block", "n_tokens")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("_part_start"))
    within = F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("block"))
    starts = sizes.select("part", "block", F.coalesce(within, F.lit(0)).alias("_in_part")).join(parts, "part")
    starts = starts.select("part", "block", (F.col("_in_part") + F.col("_part_start")).alias("before"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return files.join(starts, ["part", "block"]).select("documents", "payload", "before").mapInArrow(
        _read_blocks(with_ids), schema
    )
