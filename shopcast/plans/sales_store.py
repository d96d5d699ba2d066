"""A store of sales deliveries: typed sales by sale month, and unusable records apart.

A delivery is what was loaded on one UTC day. Its records go to files of their
own, typed ones to the part of their sale month and all others, unchanged and
with a reason, to the quarantine. Merging a part's files and moving records out
of the quarantine are new versions of the store, so a reader sees every record
exactly once and a stopped job changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.dates import sale_day, utc_day
from shopcast.functions.values import nan_to_null
from shopcast.plans.ingest import quarantined_sales, typed_sales
from shopcast.sources.schemas import SALES_SCHEMA, TYPED_SALES_SCHEMA
from shopcast.sources.versions import Parts, VersionedTable

QUARANTINE = "quarantine"
DELIVERIES = "deliveries"  # the days delivered so far
QUARANTINE_SCHEMA = T.StructType([*SALES_SCHEMA.fields, T.StructField("reason", T.StringType())])
DELIVERY_SCHEMA = T.StructType([T.StructField("delivery", T.DateType())])
# Layouts of date text, besides the feed's own, that recovery understands: their exact shape and their meaning.
OTHER_LAYOUTS = ((r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"), (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"))


def _sale_month() -> Column:
    return F.date_format("date", "yyyy-MM")


def sale_months(parts: Parts) -> list[str]:
    return [p for p in parts if p not in (QUARANTINE, DELIVERIES)]


def _appended(old: Parts, new: Parts) -> Parts:
    return {part: old.get(part, []) + folders for part, folders in new.items()}


def deliver(sales: DataFrame, store_dir: str) -> None:
    """Add all deliveries among ``sales`` that the store lacks, each in files of its own."""
    store = VersionedTable(sales.sparkSession, store_dir)
    keyed = sales.withColumn("delivery", utc_day("loaded_at"))
    days = keyed.select("delivery").distinct().join(store.read(DELIVERY_SCHEMA, [DELIVERIES]), "delivery", "left_anti")
    new_days = store.stage(days, F.lit(DELIVERIES))
    if not new_days:
        return
    new = keyed.join(store.read_folders(DELIVERY_SCHEMA, new_days[DELIVERIES]), "delivery", "left_semi").drop("delivery")
    typed = store.stage(typed_sales(new).withColumn("delivery", utc_day("loaded_at")), _sale_month(), ["delivery"])
    unusable = quarantined_sales(new).withColumn("delivery", utc_day("loaded_at"))
    others = store.stage(unusable, F.lit(QUARANTINE), ["delivery"])
    store.commit(f"deliver-{uuid.uuid4().hex}", _appended(store.parts(), {**typed, **others, **new_days}))


def compact(spark: SparkSession, store_dir: str) -> None:
    """Merge the files of every part. Running readers keep the files they began with."""
    store = VersionedTable(spark, store_dir)
    merged = store.stage(store.read(TYPED_SALES_SCHEMA, sale_months(store.parts())), _sale_month())
    merged |= store.stage(store.read(QUARANTINE_SCHEMA, [QUARANTINE]), F.lit(QUARANTINE))
    merged |= store.stage(store.read(DELIVERY_SCHEMA, [DELIVERIES]), F.lit(DELIVERIES))
    store.commit(f"compact-{uuid.uuid4().hex}", merged)


def recover_quarantined(spark: SparkSession, store_dir: str) -> DataFrame:
    """Move records whose date is valid in another layout from the quarantine to their sale months.

    Returns the records moved, typed. Those that have such a date but no shop
    stay, with reason ``null_shop``. Both parts change in one version, so no
    record is ever in both or in neither; a repeated run finds nothing to move.
    """
    store = VersionedTable(spark, store_dir)
    text = F.trim("date")
    day = F.coalesce(*[F.when(text.rlike(shape), sale_day("date", layout)) for shape, layout in OTHER_LAYOUTS])
    held = store.read(QUARANTINE_SCHEMA, [QUARANTINE]).withColumn("_day", F.when(F.col("reason") == "bad_date", day))
    movable = F.col("_day").isNotNull() & F.col("shop_id").isNotNull()
    typed = held.where(movable).withColumns({"date": F.col("_day"), "item_price": nan_to_null("item_price")})
    moved: Parts = {}
    if not held.where(F.col("_day").isNotNull()).isEmpty():
        moved = store.stage(typed.select(*TYPED_SALES_SCHEMA.names), _sale_month())
        reason = F.when(F.col("_day").isNotNull(), F.lit("null_shop")).otherwise(F.col("reason"))
        left = store.stage(held.where(~movable).withColumn("reason", reason).drop("_day"), F.lit(QUARANTINE))
        store.commit(f"recover-{uuid.uuid4().hex}", {QUARANTINE: [], **left, **_appended(store.parts(), moved)})
    return store.read_folders(TYPED_SALES_SCHEMA, [f for folders in moved.values() for f in folders])


def read_sales(spark: SparkSession, store_dir: str, version: int | None = None) -> DataFrame:
    """All typed sales of the store."""
    store = VersionedTable(spark, store_dir)
    return store.read(TYPED_SALES_SCHEMA, sale_months(store.parts(version)), version)


def read_quarantine(spark: SparkSession, store_dir: str, version: int | None = None) -> DataFrame:
    """All quarantined records of the store, with their reasons."""
    return VersionedTable(spark, store_dir).read(QUARANTINE_SCHEMA, [QUARANTINE], version)


def part_sizes(spark: SparkSession, store_dir: str, version: int | None = None) -> DataFrame:
    """Per part that holds records: their number, the deliveries that brought them, and the part's files."""
    file = F.input_file_name().alias("file_path")
    sales = read_sales(spark, store_dir, version).select(_sale_month().alias("part"), "loaded_at", file)
    others = read_quarantine(spark, store_dir, version).select(F.lit(QUARANTINE).alias("part"), "loaded_at", file)
    per_file = sales.union(others).groupBy("part", utc_day("loaded_at").alias("delivery"), "file_path").count()
    return per_file.groupBy("part").agg(
        F.sum("count").alias("rows"),
        F.count_distinct("delivery").alias("deliveries"),
        F.count_distinct("file_path").alias("files"),
    )
