"""Questions about stored versions: current rows, corrections, id collisions and customer moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scd import VALID_FROM, VALID_TO


def current_versions(versions: DataFrame) -> DataFrame:
    """The open version of every key, without its interval columns."""
    return versions.filter(F.col(VALID_TO).isNull()).drop(VALID_FROM, VALID_TO)


def corrected_transactions(versions: DataFrame) -> DataFrame:
    """Transaction ids with at least two versions: count, first and current spend, customers."""
    per_id = (versions.filter(F.col("transaction_id").isNotNull())
              .groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.min_by("spend", VALID_FROM).alias("first_spend"),
                   F.max_by("spend", VALID_FROM).alias("current_spend"),
                   F.count_distinct("customer_id").alias("customers")))
    return per_id.filter(F.col("versions") >= 2).select(
        "transaction_id", F.col("versions").cast("bigint"), "first_spend", "current_spend",
        F.col("customers").cast("bigint"))


def transaction_id_collisions(versions: DataFrame) -> DataFrame:
    """Ids whose versions name two or more distinct customers.

    Versions are first reduced to one row per id and customer (combined map-side), so the list
    gathered per id is bounded by its distinct customers.
    """
    per_customer = (versions.filter(F.col("transaction_id").isNotNull())
                    .groupBy("transaction_id", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n")))
    per_id = per_customer.groupBy("transaction_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        F.count("customer_id").alias("customer_count"),
        F.sum("n").alias("versions"))
    return per_id.filter(F.col("customer_count") >= 2).select(
        "transaction_id", "customer_ids", F.col("customer_count").cast("bigint"),
        F.col("versions").cast("bigint"))


def attribute_changes(versions: DataFrame, key: str, attribute: str, at: str = "moved_at") -> DataFrame:
    """Consecutive versions of a key whose ``attribute`` differs (null-aware, exact values)."""
    order = Window.partitionBy(key).orderBy(VALID_FROM)
    with_prev = versions.select(
        key, VALID_FROM, F.col(attribute).alias("_to"),
        F.lag(attribute).over(order).alias("_from"),
        F.lag(VALID_FROM).over(order).alias("_prev_from"))
    moved = with_prev.filter(F.col("_prev_from").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_to")))
    return moved.select(key, F.col(VALID_FROM).alias(at), F.col("_from").alias(f"from_{attribute}"),
                        F.col("_to").alias(f"to_{attribute}"))


def spend_by_payment_type(current: DataFrame) -> DataFrame:
    """Per payment type and category over current versions: transactions, total spend and
    distinct customers.  Rows are first reduced per customer (combined map-side), so the distinct
    count is a plain count of the reduced rows."""
    per_customer = (current.groupBy("payment_type", "category", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("spend").cast("bigint")).alias("s")))
    return (per_customer.groupBy("payment_type", "category")
            .agg(F.sum("n").cast("bigint").alias("transactions"), F.sum("s").cast("bigint").alias("total_spend"),
                 F.count("customer_id").cast("bigint").alias("customers"))
            .orderBy(F.col("payment_type").asc_nulls_first(), F.col("category").asc_nulls_first()))


def reassigned_spend(versions: DataFrame, customers: DataFrame, attribute: str = "city") -> DataFrame:
    """Spend that reports count under a customer's present ``attribute`` although it was another then.

    ``versions`` and ``customers`` are type 2 tables.  Each transaction version takes the attribute that
    its customer had at its ``valid_from``; versions older than the customer are left out.  Both tables are
    put in one order of time per customer, where each transaction follows the version it belongs to, so
    no intervals are compared.  Transactions are first summed per customer and time, which leaves a hot
    customer no more rows than there were loads.  Values compare exactly, nulls as equal.
    """
    then, now = f"{attribute}_then", f"{attribute}_now"
    loads = (versions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", F.col(VALID_FROM).alias("at"))
             .agg(F.count(F.lit(1)).alias("transactions"), F.sum(F.col("spend").cast("bigint")).alias("spend")))
    states = customers.select("customer_id", F.col(VALID_FROM).alias("at"), F.struct(attribute).alias("state"))
    in_time = Window.partitionBy("customer_id").orderBy("at", F.col("state").isNull())
    whole = Window.partitionBy("customer_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = loads.unionByName(states, allowMissingColumns=True).select(
        "customer_id", "transactions", "spend",
        F.last("state", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_then"),
        F.last("state", ignorenulls=True).over(whole).alias("_now"))
    moved = placed.filter(F.col("transactions").isNotNull() & F.col("_then").isNotNull()).select(
        "customer_id", "transactions", "spend", F.col("_then")[attribute].alias(then), F.col("_now")[attribute].alias(now)) \
        .filter(~F.col(then).eqNullSafe(F.col(now)))
    per_customer = moved.groupBy(then, now, "customer_id").agg(F.sum("transactions").alias("n"), F.sum("spend").alias("s"))
    return per_customer.groupBy(then, now).agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("customers"), F.sum("s").alias("total_spend"))
