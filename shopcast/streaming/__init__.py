"""Structured Streaming jobs over the arriving daily sales feed.

The feed is read as a file stream (new Parquet files in a folder, taken in
arrival order). No watermark is set: a record may arrive any number of days
after its sale day and still updates its month. The queries keep no state:
each micro-batch stores its own totals, which are added up on reading.
Progress lives in each query's checkpoint folder, so a stopped job restarted
with the same folders neither loses nor repeats a record.
"""
