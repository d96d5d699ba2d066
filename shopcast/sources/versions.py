"""Tables kept as versions that appear whole or not at all.

A table is divided into parts (such as months). Rows are first written to new
folders, which no reader looks at. A version is one small file that names the
folders of every part; adding it is a single rename, so a stop at any moment
leaves the version before. Folders are never rewritten: earlier versions stay
readable, and so does whatever a running job reads. Each version carries the
name of the load that made it, so a load that is repeated can be told.

One writer at a time; any number of readers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopcast.sources import storage

SPLITS_PER_FILE = 64
Parts = dict[str, list[str]]
_NAME = re.compile(r"(\d{8})-([\w.-]+)$")


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def history(self) -> list[tuple[int, str]]:
        """Number and load of every version, oldest first."""
        found = (_NAME.fullmatch(name) for name in storage.files(self.spark, f"{self.path}/versions"))
        return sorted((int(m[1]), m[2]) for m in found if m)

    def parts(self, version: int | None = None) -> Parts:
        """The folders of each part in a version (default: the newest; no parts before the first)."""
        history = dict(self.history())
        if version is None:
            version = max(history, default=0)
        if version == 0:
            return {}
        return json.loads(storage.read_text(self.spark, self._file(version, history[version])))

    def stage(self, rows: DataFrame, part: Column, within: Sequence[str] = ()) -> Parts:
        """Write rows to new folders, one for each value of ``part``, and return them.

        Spark evens out the tasks, so a large part takes several. Rows of
        different values of the ``within`` columns go to different files; as
        those may be many and small, tasks are then dealt by key, and rows from
        every ``SPLITS_PER_FILE`` input splits apart.
        """
        folder = f"data/{uuid.uuid4().hex}"
        keys = ["part_key", *within]
        keyed = rows.withColumn("part_key", part.cast("string"))
        if within:
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            keyed = keyed.repartition(tasks, *keys, F.floor(F.spark_partition_id() / SPLITS_PER_FILE))
        else:
            keyed = keyed.hint("rebalance", F.col("part_key"))
        keyed.write.partitionBy(*keys).parquet(f"{self.path}/{folder}")
        names = [f.rstrip("/").rsplit("/", 1)[1] for f in storage.folders(self.spark, f"{self.path}/{folder}")]
        return {n.split("=", 1)[1]: [f"{folder}/{n}"] for n in names if n.startswith("part_key=")}

    def commit(self, load: str, changed: Parts) -> int:
        """Add a version in which the ``changed`` parts have these folders and all others stay; return its number."""
        number = max((n for n, _ in self.history()), default=0) + 1
        parts = {name: folders for name, folders in {**self.parts(), **changed}.items() if folders}
        storage.publish_text(self.spark, self._file(number, load), json.dumps(parts, sort_keys=True))
        return number

    def read(self, schema: StructType, parts: Iterable[str] | None = None, version: int | None = None) -> DataFrame:
        """The rows of some parts (default: all) in a version (default: the newest)."""
        stored = self.parts(version)
        wanted = stored if parts is None else [p for p in parts if p in stored]
        return self.read_folders(schema, [f for p in wanted for f in stored[p]])

    def read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{f}" for f in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)

    def _file(self, number: int, load: str) -> str:
        name = f"{number:08d}-{load}"
        if not _NAME.fullmatch(name):
            raise ValueError(f"a load is named by letters, digits, '_', '.' and '-', not {load!r}")
        return f"{self.path}/versions/{name}"
