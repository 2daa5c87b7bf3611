"""What is owed to vendors: bills matched with payments, oldest first.

Bills and payments of a vendor are laid end to end by running totals. Where a bill and a
payment overlap, that much of the bill is paid by it. One pass over both in the order of
their starts finds all overlaps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welldeck.operators.dedup import is_true
from welldeck.operators.storage import publish
from welldeck.plans.ledger import AS_OF, CURRENT_LINES_SQL, current_lines
from welldeck.sources.feeds import Feeds

TERMS_DAYS = 30
PARTY = ["company_id", "entity_vendor_id"]


def payment_activity(lines: DataFrame, as_of: dt.date = AS_OF, terms_days: int = TERMS_DAYS) -> DataFrame:
    """One row per bill: a posted line that credits a vendor. Lines that debit the vendor
    pay its bills in the order of journal date and id. ``days_to_pay`` is set once
    a bill is fully paid, and negative if it was paid in advance."""
    posted = lines.where(is_true(F.col("is_posted")) & F.col("entity_vendor_id").isNotNull() & (F.col("gross_value") != 0))
    in_order = Window.partitionBy(*PARTY, F.col("gross_value") < 0).orderBy("journal_date", "id")
    end = F.sum(F.abs("gross_value")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    laid = posted.select(*PARTY, "id", "voucher_id", "journal_date", "gross_value", end.alias("end"))
    row = F.struct("id", F.col("journal_date").alias("day"), "end")

    along = Window.partitionBy(*PARTY).orderBy("start", "id")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def current(is_bill: bool) -> Column:
        return F.last(F.when((F.col("gross_value") < 0) == is_bill, row), ignorenulls=True).over(so_far)

    met = laid.withColumn("start", F.col("end") - F.abs("gross_value")).select(
        "start", current(True).alias("bill"), current(False).alias("payment"), F.lead("start").over(along).alias("next"))
    paid = (F.least("bill.end", "payment.end", "next") - F.col("start")).alias("paid")
    matched = met.where(F.col("bill").isNotNull() & F.col("payment").isNotNull()).select("bill", "payment", paid).where("paid > 0").groupBy(
        F.col("bill.id").alias("id")).agg(
        F.sum("paid").alias("paid"), F.count_distinct("payment.id").alias("payments"),
        F.min("payment.day").alias("first"), F.max("payment.day").alias("last"))

    bills = laid.where("gross_value < 0").join(matched, "id", "left")
    amount, money = -F.col("gross_value"), "decimal(19,4)"
    remaining = amount - F.coalesce("paid", F.lit(0))
    due = F.date_add("journal_date", terms_days)
    return bills.select(
        F.col("id").alias("invoice_id"), "company_id", F.col("entity_vendor_id").alias("vendor_id"), "voucher_id",
        F.col("journal_date").alias("invoice_date"), due.alias("due_date"), amount.cast(money).alias("invoice_amount"),
        F.coalesce("paid", F.lit(0)).cast(money).alias("paid_amount"), F.coalesce("payments", F.lit(0)).cast("long").alias("payment_count"),
        F.col("first").alias("first_payment_date"), F.col("last").alias("last_payment_date"),
        F.date_diff("first", "journal_date").alias("days_to_first_payment"),
        F.when(remaining == 0, F.date_diff("last", "journal_date")).alias("days_to_pay"),
        remaining.cast(money).alias("amount_remaining"), (remaining == 0).alias("is_fully_paid"),
        ((remaining > 0) & (due < F.lit(as_of))).alias("is_overdue"))


def ap_payment_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vendor bill with what was paid on it, what is open and how long it took."""
    found = payment_activity(current_lines(Feeds(spark, source_dir).ledger_lines))
    return publish(spark, source_dir, "fct_ap_payment_activity", found, cluster_by=["company_id", "invoice_date"])


# Reference SQL (DuckDB dialect): every bill against every payment of its vendor.
AP_PAYMENT_ACTIVITY_SQL = CURRENT_LINES_SQL + """
, laid AS (
  SELECT *, abs(gross_value) AS amount, gross_value < 0 AS is_bill,
         sum(abs(gross_value)) OVER (PARTITION BY company_id, entity_vendor_id, gross_value < 0 ORDER BY journal_date, id) AS upto
  FROM lines WHERE is_posted AND entity_vendor_id IS NOT NULL AND gross_value <> 0
), matched AS (
  SELECT b.id, sum(least(b.upto, p.upto) - greatest(b.upto - b.amount, p.upto - p.amount)) AS paid, count(*) AS payments,
         min(p.journal_date) AS first, max(p.journal_date) AS last
  FROM laid b JOIN laid p ON p.company_id = b.company_id AND p.entity_vendor_id = b.entity_vendor_id AND b.is_bill AND NOT p.is_bill
   AND least(b.upto, p.upto) > greatest(b.upto - b.amount, p.upto - p.amount)
  GROUP BY b.id
)
SELECT l.id AS invoice_id, company_id, entity_vendor_id AS vendor_id, voucher_id, journal_date AS invoice_date,
       journal_date + 30 AS due_date, amount AS invoice_amount, coalesce(paid, 0) AS paid_amount, coalesce(payments, 0) AS payment_count,
       first AS first_payment_date, last AS last_payment_date, first - journal_date AS days_to_first_payment,
       CASE WHEN paid = amount THEN last - journal_date END AS days_to_pay, amount - coalesce(paid, 0) AS amount_remaining,
       coalesce(paid = amount, false) AS is_fully_paid,
       coalesce(paid, 0) < amount AND journal_date + 30 < DATE '2025-01-01' AS is_overdue
FROM laid l LEFT JOIN matched m ON m.id = l.id WHERE is_bill
"""
