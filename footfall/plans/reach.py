"""The stores that every device was ever seen in, kept beside the visits.

All-history crossover needs nothing else. The summary is brought up to date from the
store-days published since it was made, so a new day costs reading that day and the
summary, not all visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.metrics import device_stores
from footfall.sources.warehouse import Warehouse, new_run, publications, read_visits, read_written, stored_days

SUMMARY = "mac string, stores array<string>"
MADE = "run bigint, upto bigint"


def stored_device_stores(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """``mac`` and ``stores`` of all devices in the stored visits.

    Store-days that only gained visits are merged into the summary. If one has lost visits
    since, the summary is made anew, as it can't tell whether another day still has them.
    """
    path, record = f"{wh.root}/device_stores", f"{wh.root}/device_stores_made"
    read = lambda run: read_written(spark, f"{path}/run={run}", SUMMARY)
    run, upto = spark.createDataFrame([(0, 0)], MADE).union(read_written(spark, record, MADE)).agg(
        F.max(F.struct("run", "upto")).alias("last")
    ).first()["last"]
    news = publications(spark, wh, upto)
    latest, grew = news.agg(F.max("run"), F.min("grew")).first()
    if latest is None:
        return read(run)
    if run and grew:
        fresh = device_stores(stored_days(spark, wh, news))
        both = read(run).unionByName(fresh).groupBy("mac").agg(F.flatten(F.collect_list("stores")).alias("stores"))
        summary = both.select("mac", F.array_distinct("stores").alias("stores"))
    else:
        summary = device_stores(read_visits(spark, wh))
    made = new_run()
    summary.write.parquet(f"{path}/run={made}")
    spark.createDataFrame([(made, latest)], MADE).coalesce(1).write.mode("append").parquet(record)
    return read(made)
