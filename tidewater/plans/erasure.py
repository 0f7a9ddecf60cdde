"""Erasing customers from the landing files and from every stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewater.plans.refresh import RefreshResult, refresh
from tidewater.session import new_lake_root, remove_own_folder


def erase_customers(spark: SparkSession, txn_landing: str, cust_landing: str, lake_root: str,
                    customer_ids: Sequence[str]) -> tuple[RefreshResult, list[str]]:
    """Every table of the strict flow as if the customers, matched as exact text, had never been there.

    A row of an erased customer may have closed another customer's version, or won over it, and stored files
    cannot be changed in place.  So the landing lines of all others are written to a new folder, and all
    layers are made from these; one call for many customers costs as much as for one.  Later refreshes
    read the new landing folders ``transactions`` and ``customers`` next to the new lake, whose files count
    as loaded.  The old lake is removed if this process made it.  Returned with the result are the old
    folders that still hold the customers and are left for their owner to remove.
    """
    root = new_lake_root(spark, "erased")
    landing = {f"{root}/transactions": txn_landing, f"{root}/customers": cust_landing}
    for new, old in landing.items():
        lines = spark.read.option("mergeSchema", "true").parquet(old)
        lines.filter(F.coalesce(~F.col("customer_id").isin(list(customer_ids)), F.lit(True))).write.parquet(new)
    result = refresh(spark, *landing, f"{root}/lake", strict=True)
    return result, [folder for folder in (txn_landing, cust_landing, lake_root) if not remove_own_folder(spark, folder)]
