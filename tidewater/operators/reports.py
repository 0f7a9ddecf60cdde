"""Gold reports over the star of transaction versions and current customers.

The reports never need the full joined rows: the fact is first reduced to one row per customer and
category (partial sums and counts, combined map-side, so a customer holding a large share of the
rows costs no more than any other), and only that reduced table is joined with the customer
dimension.  All three reports come from the same reduced join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUSTOMER_ATTRIBUTES = ["age_group", "city", "occupation", "gender", "marital_status", "avg_income"]
ENRICHED_FACT_COLUMNS = ["customer_id", "transaction_month", "category", "payment_type", "spend",
                         "transaction_id", "valid_from", "valid_to"]

LONG_COLUMNS = ("report", "group_1", "group_2", "value")


def enrich(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact version joined with its customer's current attributes (inner, exact text key)."""
    customers = dim.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return fact.select(*ENRICHED_FACT_COLUMNS).join(customers, "customer_id", "inner").select(
        *ENRICHED_FACT_COLUMNS, *CUSTOMER_ATTRIBUTES)


def orphans(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact versions whose customer id matches no current customer row."""
    return fact.join(dim.select("customer_id"), "customer_id", "left_anti").select(*fact.columns)


def customer_category_totals(fact: DataFrame) -> DataFrame:
    """Per customer and category: sum and count of non-null spend, and number of versions."""
    return (fact.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "category")
            .agg(F.sum(F.col("spend").cast("bigint")).alias("spend_sum"),
                 F.count("spend").alias("spend_n"),
                 F.count(F.lit(1)).alias("versions")))


def total_changes(changes: DataFrame) -> DataFrame:
    """What changed versions add to the totals per customer and category, and take back from them.

    A version whose interval alone changed leaves them as they are."""
    taken = changes.filter(F.col("change") == "replace").select("before.customer_id", "before.category", "before.spend",
                                                                F.lit(-1).alias("sign"))
    added = changes.filter(F.col("change") != "close").select("customer_id", "category", "spend", F.lit(1).alias("sign"))
    sign = F.col("sign").cast("bigint")
    return (added.unionByName(taken).filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "category")
            .agg(F.sum(F.col("spend") * sign).alias("spend_sum"),
                 F.sum(F.when(F.col("spend").isNotNull(), sign).otherwise(0)).alias("spend_n"),
                 F.sum(sign).alias("versions")))


def standing_totals(changes: DataFrame) -> DataFrame:
    """The totals per customer and category from all their changes, as ``customer_category_totals`` gives them."""
    n = F.sum("spend_n")
    return (changes.groupBy("customer_id", "category")
            .agg(F.when(n > 0, F.sum("spend_sum")).alias("spend_sum"), n.alias("spend_n"), F.sum("versions").alias("versions"))
            .filter(F.col("versions") > 0))


def with_customers(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Totals per customer and category joined with current customer attributes."""
    return totals.join(dim.select("customer_id", "age_group", "city", "occupation", "gender"), "customer_id", "inner")


def reduced_join(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """The per-customer-and-category totals joined with current customer attributes."""
    return with_customers(customer_category_totals(fact), dim)


def total_spend(joined: DataFrame) -> DataFrame:
    return (joined.groupBy("occupation", "gender")
            .agg(F.sum("spend_sum").cast("bigint").alias("total_spend"))
            .orderBy(F.col("occupation").asc_nulls_first(), F.col("gender").asc_nulls_first()))


def average_spend(joined: DataFrame) -> DataFrame:
    n = F.sum("spend_n")
    mean = F.when(n > 0, F.sum("spend_sum").cast("double") / n)
    return (joined.groupBy("age_group").agg(mean.alias("average_spend"))
            .orderBy(F.col("age_group").asc_nulls_first()))


def customer_distribution(joined: DataFrame, distinct: bool) -> DataFrame:
    """Rows per city and category; with ``distinct``, the exact number of distinct customers,
    which is the number of reduced rows because each holds one customer and category."""
    measure = F.count(F.lit(1)) if distinct else F.sum("versions")
    return (joined.groupBy("city", "category").agg(measure.cast("bigint").alias("customer_count"))
            .orderBy(F.col("city").asc_nulls_first(), F.col("category").asc_nulls_first()))


def approx_customer_distribution(joined: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct customers per city and category estimated with a mergeable HyperLogLog++ sketch.

    A sketch ignores repeats, so it runs over the reduced join (one row per customer and category)
    and gives the same estimate as over every joined version, without the fact-sized join."""
    return (joined.groupBy("city", "category")
            .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("customer_count")))


def long_table(total: DataFrame, average: DataFrame, distribution: DataFrame,
               names: tuple[str, str, str]) -> DataFrame:
    """The three reports in one table of report name, two group values and a double value."""
    parts = [
        total.select(F.lit(names[0]).alias("report"), F.col("occupation").alias("group_1"),
                     F.col("gender").alias("group_2"), F.col("total_spend").cast("double").alias("value")),
        average.select(F.lit(names[1]).alias("report"), F.col("age_group").alias("group_1"),
                       F.lit(None).cast("string").alias("group_2"), F.col("average_spend").alias("value")),
        distribution.select(F.lit(names[2]).alias("report"), F.col("city").alias("group_1"),
                            F.col("category").alias("group_2"),
                            F.col("customer_count").cast("double").alias("value")),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def compare_variants(strict: DataFrame, lenient: DataFrame) -> DataFrame:
    """Full outer comparison of two long tables on report and groups, nulls matching nulls."""
    s, l = strict.alias("s"), lenient.alias("l")
    keys = ["report", "group_1", "group_2"]
    cond = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys])
    joined = s.join(l, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"l.{k}")).alias(k) for k in keys],
        F.col("s.value").alias("strict_value"),
        F.col("l.value").alias("lenient_value"),
        (F.col("l.value") - F.col("s.value")).alias("difference"),
    )
