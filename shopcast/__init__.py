"""shopcast: monthly retail demand forecasting on Spark.

The package turns a raw daily sales feed, a product master and a forecast grid
into monthly shop-item features, trains boosted regression trees,
scores a last-value baseline and measures forecast error over the grid. Every
step is a DataFrame plan, so the same code runs on a laptop and on a cluster.

Layout:
    functions/  column expressions (date parsing, clipping, NaN handling)
    sources/    declared schemas, readers and writers
    operators/  filters, roll-ups, joins, top-1 per pair, global ordering
    plans/      composed jobs: features, baseline, evaluation, model, pipeline
    streaming/  Structured Streaming versions of ingest, split, features, baseline
    jobs.py     one function per named job, taking (spark, tables_folder)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
