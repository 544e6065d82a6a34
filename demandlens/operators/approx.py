"""Cheap, bounded-error results for very large demand tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_distinct_items_approx(demand: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL catalog numbers per dataset and month (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so the shuffle is a few
    kilobytes per group whatever the number of items.
    """
    return demand.groupBy("dataset", "month").agg(
        F.approx_count_distinct("catalog_number", rsd).cast("long").alias("items")
    )


def heavy_items_approx(demand: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Items carrying at least ``min_share`` of their dataset's absolute order volume; exact.

    Volumes are summed per item before the shuffle, then once more per dataset.
    """
    rows = demand.filter(F.col("actual").isNotNull())
    volumes = rows.groupBy("dataset", "catalog_number").agg(F.sum(F.abs("actual")).alias("_volume"))
    totals = volumes.groupBy("dataset").agg(F.sum("_volume").alias("_total")).filter("_total > 0")
    share = F.col("_volume") / F.col("_total")
    return volumes.join(totals, "dataset").filter(share >= min_share).select("dataset", "catalog_number", share.alias("share"))
