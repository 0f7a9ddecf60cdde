"""Gold reports over conformed spellings: transactions find their customer, and groups are not split."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import reports
from tidewater.operators.conform import conform, folded, folded_id, other_spellings, value_counts
from tidewater.operators.scd import latest_per_sequence, scd1
from tidewater.plans import finance as fin
from tidewater.plans.refresh import Lake

SPELLINGS = "_spellings"
ID = "customer_id"
# Text columns of the validated tables and the fields whose spellings they share.
FACT_FIELDS = {ID: ID, **{c: f"transactions.{c}" for c in ("transaction_month", "category", "payment_type")}}
DIM_FIELDS = {ID: ID, **{c: f"customers.{c}" for c in ("age_group", "city", "occupation", "gender", "marital_status")}}


def conform_reports(lake: Lake) -> None:
    """Replace the three gold tables of a strict flow by reports over conformed rows.

    Landing, bronze and validated tables stay as they arrived; the spellings in use are stored beside them.
    The next refresh makes the plain reports again, so call this after each."""
    fact, dim = lake.table(fin.FACT_SILVER_TEMP), lake.table(fin.DIM_SILVER_TEMP)
    value = F.col("value")
    key = F.when(F.col("field") == ID, folded_id(value, "cus")).otherwise(folded(value))
    spellings = lake.logged(SPELLINGS, "field string, value string, spelling string")
    spellings.replace(other_spellings(value_counts([(fact, FACT_FIELDS), (dim, DIM_FIELDS)]), key))
    versions = latest_per_sequence(conform(fact, spellings.read(), FACT_FIELDS), fin.TRANSACTION_KEYS, fin.SEQUENCE)
    customers = scd1(conform(dim, spellings.read(), DIM_FIELDS), fin.CUSTOMER_KEYS, fin.SEQUENCE)
    joined = reports.reduced_join(versions, customers).persist()
    try:
        for name, report in ((fin.TOTAL_SPEND, reports.total_spend(joined)), (fin.AVERAGE_SPEND, reports.average_spend(joined)),
                             (fin.DISTRIBUTION, reports.customer_distribution(joined, distinct=False))):
            table = lake.replaced(name)
            table.commit(report, table.next_version(), source=f"spellings {spellings.latest_version()}")
    finally:
        joined.unpersist()
