"""A stored monthly feature table that newly loaded sales are merged into.

Every load adds a version (see ``shopcast.sources.versions``) in which only the
sale months that it touches are written anew; all earlier versions stay
readable, so a past forecast can be trained again on what was known then.

Beside the feature columns, each row keeps what can be added up (units, price
sum and price count) and the versions that added and last changed it. Groups
of unknown items are kept too, out of readers' sight: once an item is known,
the next load of one of its months brings back the units sold before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.functions.dates import month_index
from shopcast.functions.values import clip
from shopcast.operators.aggregates import monthly_rows
from shopcast.operators.joins import item_info
from shopcast.sources.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from shopcast.sources.versions import VersionedTable

GROUP = ("shop_id", "item_id", "date_year", "date_month")
TOTALS = ("units", "price_sum", "price_n")
STORED_SCHEMA = T.StructType(
    [
        *FEATURE_SCHEMA.fields,
        T.StructField("units", T.DoubleType()),
        T.StructField("price_sum", T.DoubleType()),
        T.StructField("price_n", T.LongType()),
        T.StructField("known_item", T.BooleanType()),
        T.StructField("added_in", T.IntegerType()),
        T.StructField("changed_in", T.IntegerType()),
        T.StructField("written_in", T.IntegerType()),
    ]
)


def batch_totals(sales: DataFrame) -> DataFrame:
    """Per shop-item-month totals of a batch of raw records."""
    return monthly_rows(sales).groupBy(*GROUP).agg(
        F.sum("item_cnt_day").alias("units"),
        F.sum("item_price").alias("price_sum"),
        F.count("item_price").alias("price_n"),
    )


def merge_batch(sales: DataFrame, products: DataFrame, categories: DataFrame, table_dir: str, load: str) -> None:
    """Merge a batch of raw records into the table as its next version.

    ``load`` names the batch; one that the table holds already changes
    nothing. Item ids are unique in ``products``, category ids in
    ``categories``. The batch is read once, for its totals, which are written
    first; the months that they touch are few, whatever the size of the batch.
    """
    table = VersionedTable(sales.sparkSession, table_dir)
    history = table.history()
    if load in {name for _, name in history}:
        return
    number = max((n for n, _ in history), default=0) + 1
    month = month_index("date_year", "date_month")
    staged = table.stage(batch_totals(sales).withColumn("date_block_num", month), F.lit("batch"))
    new = table.read_folders(STORED_SCHEMA, staged.get("batch", []))
    touched = [str(row.date_block_num) for row in new.select("date_block_num").distinct().collect()]
    if not touched:
        table.commit(load, {})
        return
    new = new.withColumns({"added_in": F.lit(number), "changed_in": F.lit(number)})
    columns = [*GROUP, *TOTALS, "added_in", "changed_in"]
    merged = table.read(STORED_SCHEMA, touched).select(*columns).union(new.select(*columns)).groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in TOTALS], F.min("added_in").alias("added_in"), F.max("changed_in").alias("changed_in")
    )
    info = item_info(products, categories).withColumn("known_item", F.lit(True))
    rows = merged.join(info, "item_id", "left").withColumns(
        {
            "date_block_num": month,
            "item_cnt_month": clip("units"),
            "item_price": F.when(F.col("price_n") > 0, F.col("price_sum") / F.col("price_n")),
            "known_item": F.coalesce("known_item", F.lit(False)),
            "written_in": F.lit(number),
        }
    )
    table.commit(load, table.stage(rows.select(*STORED_SCHEMA.names), F.col("date_block_num")))


def read_store(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The feature table as of a version (default: the newest)."""
    stored = VersionedTable(spark, table_dir).read(STORED_SCHEMA, version=version)
    return stored.where("known_item").select(*FEATURE_COLUMNS)


def version_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per version: its load, rows, groups that are new, groups that its load changed, and units.

    Every stored folder is read once, however many versions share it.
    """
    table = VersionedTable(spark, table_dir)
    written: dict[str, int] = {}  # folder: the version that it was written for
    months: list[tuple[int, str, int | None, int | None]] = []
    for number, load in table.history():
        months.append((number, load, None, None))
        for month, folders in table.parts(number).items():
            months += [(number, load, int(month), written.setdefault(f, number)) for f in folders]
    here = F.col("written_in")
    counts = table.read_folders(STORED_SCHEMA, written).where("known_item").groupBy("date_block_num", "written_in").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("added_in") == here).alias("added"),
        F.count_if((F.col("added_in") < here) & (F.col("changed_in") == here)).alias("updated"),
        F.sum("item_cnt_month").alias("units"),
    )
    versions = spark.createDataFrame(months, "version int, load string, date_block_num int, written_in int")
    own = F.col("version") == here
    return versions.join(counts, ["date_block_num", "written_in"], "left").groupBy("version", "load").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(own, F.col("added"))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.when(own, F.col("updated"))), F.lit(0)).alias("updated"),
        F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"),
    )
