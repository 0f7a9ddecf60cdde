"""Bringing the customer table in line with its source by copying only missing and outdated customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.reports import CUSTOMER_ATTRIBUTES
from tidewater.plans import finance as fin
from tidewater.plans.refresh import RefreshResult, refresh
from tidewater.plans.sources import CUSTOMER_HEADERS
from tidewater.sources.database import copy_source
from tidewater.sources.landing import bind_cells, read_csv_lines

FINDINGS = "_customer_findings"


def compare_customers(customers: DataFrame, source: DataFrame) -> DataFrame:
    """For every customer of the source whether ``customers`` has it ``equal``, ``different`` or ``missing``.

    Texts compare exactly, and null equals only null."""
    stored = customers.select("customer_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("stored"))
    finding = (F.when(F.col("stored").isNull(), "missing")
               .when(F.col("stored").eqNullSafe(F.struct(*CUSTOMER_ATTRIBUTES)), "equal").otherwise("different"))
    return source.join(stored, "customer_id", "left").select("customer_id", finding.alias("finding"))


def resync_customers(spark: SparkSession, txn_landing: str, cust_landing: str, lake_root: str, source: DataFrame,
                     copies: str, at: dt.datetime) -> tuple[RefreshResult, DataFrame]:
    """Refresh the strict flow, copy the customers that it has not as in ``source``, and refresh again.

    The copy lands below ``copies`` as CSV with a header, and its lines in the landing table ``cust_landing``,
    a folder, as an extract that arrives ``at`` that time, which must be later than all others.  ``source``
    has one row for each customer.  Returns the flow and what the comparison found.  A run that was stopped is
    repeated as a whole; when all customers are equal nothing lands.
    """
    result = refresh(spark, txn_landing, cust_landing, lake_root)
    findings = result.lake.replaced(FINDINGS)
    findings.replace(compare_customers(result.customers(), source))
    found = findings.read()
    wanted = source.join(found.filter(F.col("finding") != "equal"), "customer_id", "left_semi").select("customer_id", *CUSTOMER_ATTRIBUTES)
    if wanted.isEmpty():
        return result, found
    extract = f"{copies}/resync-{at:%Y%m%dT%H%M%S.%f}"
    copy_source(wanted, extract, CUSTOMER_HEADERS)
    lines = bind_cells(read_csv_lines(spark, extract, at), fin.CUSTOMER_HEADER).drop("extras")
    lines.withColumn("header", F.lit(",".join(fin.CUSTOMER_HEADER.values()))).write.mode("append").parquet(cust_landing)
    return refresh(spark, txn_landing, cust_landing, lake_root), found
