"""Receivables and ownership: signed AR transaction ledger, balances, aging,
orphan settlements, deck history, current ownership, company WI/NRI, lease NRI
and net production.

Receivable settlements are joined to invoices after both are reduced to one row
per id; balances are one conditional aggregation per invoice. Ownership decks
are reduced to one row per participant first, then grouped by well and company.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.functions.codes import decode_code, typed_key
from welldeck.operators.dedup import best_record, is_true, latest_with_ties
from welldeck.operators.graph import chain_roots
from welldeck.operators.joins import spread_null_key
from welldeck.operators.storage import cut_lineage, publish
from welldeck.sources.feeds import Feeds

AS_OF = dt.date(2025, 1, 1)
OWNERSHIP_ON_DATE = dt.date(2024, 6, 30)
SETTLEMENT_ORDER = {"payment": 2, "adjustment": 3, "netting": 4}
AGING_BUCKETS = [("bucket_current", None, 0), ("bucket_1_30", 1, 30), ("bucket_31_60", 31, 60),
                 ("bucket_61_90", 61, 90), ("bucket_over_90", 91, None)]
INTEREST_TYPES = {1: "WORKING_INTEREST", 2: "ROYALTY", 3: "OVERRIDING_ROYALTY", 4: "NET_REVENUE", 5: "OTHER"}
LEASE_NRI_CAP = 85.0
LEASE_NRI_DEFAULT = 75.0
MONEY = "decimal(28,2)"


# ---------------------------------------------------------------------------
# Receivables
# ---------------------------------------------------------------------------
def current_invoices(invoices: DataFrame) -> DataFrame:
    return best_record(invoices, ["id"], [F.col("synced_at").desc()])


def settlements(details: DataFrame) -> DataFrame:
    one = details.dropDuplicates(["id"])
    return one.withColumn("kind", F.lower(F.trim(F.col("detail_kind"))))


def transactions(invoices: DataFrame, details: DataFrame) -> DataFrame:
    inv = current_invoices(invoices)
    inv_rows = inv.select(
        F.col("id").alias("transaction_id"), F.lit("invoice").alias("transaction_type"),
        F.col("id").alias("invoice_id"), F.lit(1).alias("sort_order"),
        F.col("invoice_date").alias("transaction_date"), F.col("invoice_amount").alias("amount"),
        "voucher_id", "company_id", "owner_id",
    )
    parties = inv.select(F.col("id").alias("invoice_id"), "company_id", "owner_id")
    st = settlements(details).join(parties, "invoice_id", "inner")
    order = F.lit(None).cast("int")
    for kind, n in SETTLEMENT_ORDER.items():
        order = F.when(F.col("kind") == kind, F.lit(n)).otherwise(order)
    st_rows = st.select(
        F.col("id").alias("transaction_id"), F.col("kind").alias("transaction_type"), "invoice_id",
        order.alias("sort_order"), F.col("detail_date").alias("transaction_date"),
        F.when(F.col("kind") == "netting", -F.col("amount")).otherwise(F.col("amount")).cast("decimal(18,2)").alias("amount"),
        "voucher_id", "company_id", "owner_id",
    )
    return inv_rows.unionByName(st_rows)


def paired_invoices(inv: DataFrame) -> DataFrame:
    """Ids of advance/closeout pairs: closeouts whose advance is a current invoice,
    and the advances they name."""
    ids = inv.select(F.col("id").alias("advance_invoice_id"))
    closeouts = inv.where(F.col("invoice_type_id") == 3).join(ids, "advance_invoice_id", "left_semi")
    return closeouts.select(F.col("id").alias("pid")).union(
        closeouts.select(F.col("advance_invoice_id").alias("pid"))
    ).distinct()


def balances(invoices: DataFrame, details: DataFrame) -> DataFrame:
    inv = current_invoices(invoices)
    tx = transactions(invoices, details).where(F.col("transaction_type") != "invoice")
    zero = F.lit(0).cast(MONEY)

    def kind_sum(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), zero).cast(MONEY)

    sums = tx.groupBy("invoice_id").agg(
        kind_sum("payment").alias("payments"), kind_sum("adjustment").alias("adjustments"),
        kind_sum("netting").alias("netting"),
    )
    pairs = paired_invoices(inv)
    joined = (
        inv.select(F.col("id").alias("invoice_id"), "invoice_amount", "is_posted", "invoice_date", "company_id", "owner_id")
        .join(sums, "invoice_id", "left")
        .join(pairs, F.col("invoice_id") == F.col("pid"), "left")
    )
    pay, adj, net = (F.coalesce(F.col(c), zero) for c in ["payments", "adjustments", "netting"])
    remaining = (F.col("invoice_amount") + pay + adj + net).cast(MONEY)
    posted = F.when(is_true(F.col("is_posted")), remaining).otherwise(zero).cast(MONEY)
    paired = F.col("pid").isNotNull()
    return joined.select(
        "invoice_id", "invoice_amount",
        pay.cast(MONEY).alias("payments"), adj.cast(MONEY).alias("adjustments"), net.cast(MONEY).alias("netting"),
        remaining.alias("remaining"), posted.alias("posted_remaining"),
        (remaining - posted).cast(MONEY).alias("unposted_remaining"),
        paired.alias("is_paired"),
        ((remaining != 0) & ~paired).alias("include_record"),
        "invoice_date", "company_id", "owner_id",
    )


BALANCE_COLUMNS = ["invoice_id", "invoice_amount", "payments", "adjustments", "netting", "remaining",
                   "posted_remaining", "unposted_remaining", "is_paired", "include_record"]


def aging(bal: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    rows = bal.where(F.col("include_record"))
    age = F.datediff(F.lit(as_of), F.col("invoice_date"))
    zero = F.lit(0).cast(MONEY)
    cols = []
    for name, lo, hi in AGING_BUCKETS:
        test = F.lit(True)
        if lo is not None:
            test = test & (age >= lo)
        if hi is not None:
            test = test & (age <= hi)
        cols.append(F.when(test, F.col("remaining")).otherwise(zero).cast(MONEY).alias(name))
    return rows.select("invoice_id", "company_id", "owner_id", "invoice_date", age.alias("age_days"),
                       F.col("remaining").cast(MONEY).alias("remaining"), *cols)


def ar_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return transactions(f.ar_invoices, f.ar_details)


def ar_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return balances(f.ar_invoices, f.ar_details).select(*BALANCE_COLUMNS)


def ar_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    out = aging(balances(f.ar_invoices, f.ar_details))
    return publish(spark, source_dir, "fct_ar_aging", out, cluster_by=["company_id", "invoice_id"])


def ar_orphan_settlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlements whose invoice id is not in the invoice feed (an empty result passes)."""
    f = Feeds(spark, source_dir)
    st = settlements(f.ar_details)
    orphans = st.join(f.ar_invoices.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti")
    return orphans.select("id", "invoice_id", "kind", "amount")


def invoice_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current invoice with the first advance of its chain and what the chain still owes.

    A closeout names the advance that it closes, which may itself close an earlier one.
    ``depth`` counts the steps up to ``root_invoice_id``; ``names_missing_advance`` marks
    invoices whose advance is no current invoice. Invoices that close each other in a
    circle have no root and no chain totals."""
    f = Feeds(spark, source_dir)
    links = current_invoices(f.ar_invoices).select(F.col("id").alias("node"), F.col("advance_invoice_id").alias("parent"))
    owed = balances(f.ar_invoices, f.ar_details).select(F.col("invoice_id").alias("node"), "invoice_amount", "remaining")
    rows = cut_lineage(chain_roots(links).join(owed, "node"))
    chains = rows.where("root IS NOT NULL").groupBy("root").agg(
        F.count(F.lit(1)).alias("chain_invoices"), F.sum("remaining").cast(MONEY).alias("chain_remaining"))
    # Invoices without a root carry keys that match no chain.
    return rows.withColumn("__root", spread_null_key(F.col("root"), F.col("node"))).join(
        chains.withColumnRenamed("root", "__root"), "__root", "left").select(
        F.col("node").alias("invoice_id"), F.col("root").alias("root_invoice_id"), "depth", "in_loop",
        (F.col("parent").isNotNull() & F.col("depth").eqNullSafe(0)).alias("names_missing_advance"),
        "invoice_amount", "remaining", "chain_invoices", "chain_remaining")


# ---------------------------------------------------------------------------
# Ownership decks
# ---------------------------------------------------------------------------
def participants(decks: DataFrame) -> DataFrame:
    one = decks.dropDuplicates(["participant_id"])
    return one.withColumn("deck_type", F.lower(F.trim(F.col("deck_type"))))


def history(decks: DataFrame) -> DataFrame:
    p = participants(decks)
    return p.select(
        "participant_id", "well_id", "company_id", "owner_id", "deck_type", "deck_set_id", "is_main_set",
        "deck_id", "revision_number", "effective_date", "close_date", "product_id", "interest_type_id",
        (F.col("decimal_interest") * 100).alias("interest_pct"), "is_memo",
        F.col("close_date").isNull().alias("is_open"),
    )


def company_interest_frame(decks: DataFrame) -> DataFrame:
    """The operating company's own interest per well, deck kind and product, from
    the latest effective date among open revisions of its main deck set."""
    p = participants(decks).where(is_true(F.col("is_main_set")) & F.col("close_date").isNull())
    # Grouping and window partitioning treat a null product as one value of its own.
    keys = ["well_id", "company_id", "deck_type", "product_id"]
    latest = latest_with_ties(p, keys, "effective_date")
    own = F.col("owner_id") == F.concat(F.lit("CO-"), F.col("company_id"))
    agg = latest.groupBy(*keys).agg(
        F.max("effective_date").alias("effective_date"),
        F.count_if(own).alias("n_company"),
        F.sum(F.when(own, F.col("decimal_interest") * 100)).alias("pct"),
    )
    return agg.where(F.col("n_company") > 0).select(
        "well_id", "company_id",
        F.when(F.col("deck_type") == "expense", F.lit("WI"))
        .when(F.col("deck_type") == "revenue", F.lit("NRI")).alias("kind"),
        "product_id", "effective_date",
        F.col("pct").cast("decimal(12,8)").alias("interest_pct"),
    )


def lease_nri_frame(ci: DataFrame) -> DataFrame:
    def pick(kind: str, product: str | None) -> Column:
        test = F.col("kind") == kind
        test = test & (F.col("product_id").isNull() if product is None else (F.col("product_id") == product))
        return F.max(F.when(test, F.col("interest_pct")))

    g = ci.groupBy("well_id", "company_id").agg(
        pick("WI", None).alias("wi_null"), F.max(F.when(F.col("kind") == "WI", F.col("interest_pct"))).alias("wi_any"),
        pick("NRI", None).alias("nri_all"), pick("NRI", "OIL").alias("nri_oil"),
        pick("NRI", "GAS").alias("nri_gas"), pick("NRI", "NGL").alias("nri_ngl"),
    )
    wi = F.coalesce(F.col("wi_null"), F.col("wi_any"))
    oil = F.greatest(F.col("nri_oil"), F.col("nri_all"))
    gas = F.greatest(F.col("nri_gas"), F.col("nri_all"))
    ngl = F.greatest(F.col("nri_ngl"), F.col("nri_all"))
    lease = (
        F.when(wi.isNull(), F.lit(LEASE_NRI_DEFAULT))
        .when((wi > 0) & oil.isNotNull(),
              F.least(oil.cast("double") / wi.cast("double") * 100, F.lit(LEASE_NRI_CAP)))
    )
    return g.select(
        "well_id", "company_id", wi.alias("wi_pct"), oil.alias("oil_nri_pct"), gas.alias("gas_nri_pct"),
        ngl.alias("ngl_nri_pct"), lease.cast("double").alias("lease_nri_pct"),
        F.coalesce(oil.isNotNull() & gas.isNotNull() & ngl.isNotNull() & (oil == gas) & (gas == ngl),
                   F.lit(False)).alias("products_agree"),
    )


def ownership_history(spark: SparkSession, source_dir: str) -> DataFrame:
    out = history(Feeds(spark, source_dir).deck_interests)
    return publish(spark, source_dir, "fct_deck_interest_history", out, partition_by=["deck_type"],
                   cluster_by=["well_id", "participant_id"]).select(
        "participant_id", "well_id", "company_id", "owner_id", "deck_type", "deck_set_id", "is_main_set",
        "deck_id", "revision_number", "effective_date", "close_date", "product_id", "interest_type_id",
        "interest_pct", "is_memo", "is_open",
    )


def current_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    p = participants(Feeds(spark, source_dir).deck_interests).where(~is_true(F.col("is_memo")))
    best = best_record(
        p, ["well_id", "owner_id", "deck_type", "interest_type_id"],
        [F.col("effective_date").desc(), F.col("revision_number").desc(), F.col("participant_id").asc()],
    ).select("well_id", "owner_id", "deck_type", "interest_type_id", "decimal_interest", "effective_date",
             "revision_number", "deck_id", "product_id", "participant_id")
    return publish(spark, source_dir, "bridge_well_owner", best, cluster_by=["well_id", "owner_id"])


def company_interest(spark: SparkSession, source_dir: str) -> DataFrame:
    return company_interest_frame(Feeds(spark, source_dir).deck_interests)


def lease_nri(spark: SparkSession, source_dir: str) -> DataFrame:
    return lease_nri_frame(company_interest_frame(Feeds(spark, source_dir).deck_interests))


def ownership_on_date(spark: SparkSession, source_dir: str, on_date: dt.date = OWNERSHIP_ON_DATE) -> DataFrame:
    p = participants(Feeds(spark, source_dir).deck_interests)
    d = F.lit(on_date)
    return p.where((F.col("effective_date") <= d) & (F.col("close_date").isNull() | (F.col("close_date") >= d))).select(
        "participant_id", "well_id", "owner_id", "deck_type", "product_id", "interest_type_id",
        "decimal_interest", "is_memo",
    )


def expense_deck_total_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expense deck revisions whose working interests do not sum to one."""
    p = participants(Feeds(spark, source_dir).deck_interests).where(
        (F.col("deck_type") == "expense") & ~is_true(F.col("is_memo"))
    )
    g = p.groupBy("revision_id").agg(
        F.min("well_id").alias("well_id"),
        F.sum("decimal_interest").alias("total_interest"),
        F.count_if(F.col("decimal_interest").isNull()).alias("null_count"),
        F.count(F.lit(1)).alias("participant_count"),
    )
    off = F.coalesce(F.abs(F.col("total_interest") - 1) > 0.000001, F.lit(True))
    return g.where(off | (F.col("null_count") > 0))


def interest_label(code: Column) -> Column:
    return decode_code(code, INTEREST_TYPES)


def interest_type_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    d = Feeds(spark, source_dir).deck_interests
    g = d.groupBy("interest_type_id").agg(F.count(F.lit(1)).alias("participant_count"))
    label = interest_label(F.col("interest_type_id"))
    return g.select("interest_type_id", label.alias("label"),
                    typed_key(label, F.col("interest_type_id")).alias("type_key"), "participant_count")


def net_revenue_by_well(f: Feeds) -> DataFrame:
    """(eid, company_id, oil_nri_pct, gas_nri_pct): a product's own interest row where
    there is one, even with a null percentage, else the row for all products."""
    from welldeck.plans.ledger import accounting_well_eids

    def own_or_common(product: str) -> Column:
        own = F.col("product_id") == product
        return F.when(F.count_if(own) > 0, F.max(F.when(own, F.col("interest_pct")))).otherwise(
            F.max(F.when(F.col("product_id").isNull(), F.col("interest_pct"))))

    nri = company_interest_frame(f.deck_interests).where(F.col("kind") == "NRI")
    per_well = nri.groupBy("well_id", "company_id").agg(
        own_or_common("OIL").alias("oil_nri_pct"), own_or_common("GAS").alias("gas_nri_pct"),
    )
    return per_well.join(accounting_well_eids(f.well_sources), "well_id", "inner").groupBy("eid", "company_id").agg(
        F.max("oil_nri_pct").alias("oil_nri_pct"), F.max("gas_nri_pct").alias("gas_nri_pct"),
    )


def net_production_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved monthly production times each company's current NRI on the well."""
    from welldeck.plans import production

    f = Feeds(spark, source_dir)
    daily = production.daily_production(
        production.stage_allocations(f.unit_allocations), production.unit_key_lookup(f.well_sources)
    )
    monthly = production.monthly_production(daily, None).where(F.col("eid_resolved"))
    by_eid = net_revenue_by_well(f)
    j = monthly.join(by_eid, monthly["well_key"] == by_eid["eid"], "inner")
    net_oil = F.col("oil_bbl") * F.col("oil_nri_pct").cast("double") / 100
    net_gas = F.col("gas_mcf") * F.col("gas_nri_pct").cast("double") / 100
    return j.select(
        "eid", "month", "company_id", "oil_nri_pct", "gas_nri_pct",
        net_oil.alias("net_oil_bbl"), net_gas.alias("net_gas_mcf"),
        (F.coalesce(net_oil, F.lit(0.0)) + F.coalesce(net_gas, F.lit(0.0)) / 6).alias("net_boe"),
    )


# What the parts of a budget type code stand for, such as ``CAP_DRL_CPL``: how the money is booked, and the work it pays for.
BUDGET_BOOKED = {"CAP": "capital", "EXP": "expense"}
BUDGET_WORK = {
    "DRL": "drilling", "CPL": "completion", "FAC": "facilities", "PRD": "production", "WO": "workover", "MID": "midstream",
    "PA": "abandonment", "REG": "regulatory", "ENV": "environmental"}


def budget_classes(code: Column) -> list[Column]:
    """Category, impact and intensity of a budget from the parts of its type code. Unknown
    parts say nothing; a code without a known part is ``unclassified``."""
    parts = F.split(F.upper(F.trim(code)), "_")

    def named(names: dict[str, str]) -> Column:
        labels = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
        return F.coalesce(F.filter(F.transform(parts, lambda p: F.try_element_at(labels, p)), lambda x: x.isNotNull()), F.array().cast("array<string>"))

    work, booked = named(BUDGET_WORK), F.get(named(BUDGET_BOOKED), F.lit(0))
    steps = F.size(work)
    return [
        F.when(steps > 0, F.array_join(work, ", ")).otherwise("unclassified").alias("project_category"),
        F.coalesce(booked, F.when(steps > 0, "obligation"), F.lit("unclassified")).alias("financial_impact"),
        F.when(booked == "capital", F.when(steps > 2, "high").otherwise("medium")).when(steps > 0, "low").otherwise("unclassified").alias(
            "capital_intensity")]


def project_budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each project budget with its classes and how far it has come: a
    budget is closed in the books after its work is completed."""
    newest = best_record(Feeds(spark, source_dir).afe_budgets, ["afe_id"], [
        F.col("synced_at").desc(), F.col("approved_amount").desc_nulls_last(), F.col("afe_type_code").asc_nulls_last()])
    reached = F.filter(F.array(F.when(F.col("close_date").isNotNull(), "closed"), F.when(F.col("completion_date").isNotNull(), "work done"),
                               F.lit("open")), lambda x: x.isNotNull())
    return newest.select("afe_id", "job_id", "company_id", F.upper(F.trim("afe_type_code")).alias("afe_type_code"), "approved_amount",
                         *budget_classes(F.col("afe_type_code")), F.get(reached, F.lit(0)).alias("project_status"))


def party_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per party named anywhere in the feeds, with the roles it plays: owner,
    vendor or purchaser on ledger lines, owner on receivables, owner in decks."""
    f = Feeds(spark, source_dir)
    lines = f.ledger_lines.select(F.explode(F.array(*[
        F.struct(F.col(f"entity_{role}_id").alias("party_id"), F.lit(role).alias("role")) for role in ("owner", "vendor", "purchaser")
    ])).alias("p")).select("p.*")
    named = lines.unionAll(f.ar_invoices.select("owner_id", F.lit("invoiced_owner"))).unionAll(
        f.deck_interests.select("owner_id", F.lit("deck_owner")))
    roles = {r: F.max(F.col("role") == r).alias(f"is_{r}") for r in ("owner", "vendor", "purchaser", "invoiced_owner", "deck_owner")}
    return named.where(F.trim("party_id") != "").distinct().groupBy("party_id").agg(
        *roles.values(), F.count(F.lit(1)).alias("role_count"))


# Reference SQL (DuckDB dialect) for receivables and ownership queries.
AR_ORPHAN_SETTLEMENTS_SQL = """
SELECT DISTINCT ON (id) id, invoice_id, lower(trim(detail_kind)) AS kind, amount
FROM ar_details WHERE invoice_id NOT IN (SELECT id FROM ar_invoices)
"""

EXPENSE_DECK_TOTAL_CHECK_SQL = """
WITH p AS (SELECT DISTINCT ON (participant_id) * FROM deck_interests)
SELECT revision_id, min(well_id) AS well_id, sum(decimal_interest) AS total_interest,
       count(*) FILTER (WHERE decimal_interest IS NULL) AS null_count, count(*) AS participant_count
FROM p WHERE lower(trim(deck_type)) = 'expense' AND NOT is_memo
GROUP BY revision_id
HAVING coalesce(abs(sum(decimal_interest) - 1) > 0.000001, true)
    OR count(*) FILTER (WHERE decimal_interest IS NULL) > 0
"""

AR_BALANCES_SQL = """
WITH inv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM ar_invoices)
  WHERE rn = 1
), det AS (
  SELECT DISTINCT ON (id) id, invoice_id, lower(trim(detail_kind)) AS kind, amount FROM ar_details
), sums AS (
  SELECT invoice_id,
         coalesce(sum(amount) FILTER (WHERE kind = 'payment'), 0) AS payments,
         coalesce(sum(amount) FILTER (WHERE kind = 'adjustment'), 0) AS adjustments,
         coalesce(sum(-amount) FILTER (WHERE kind = 'netting'), 0) AS netting
  FROM det WHERE invoice_id IN (SELECT id FROM inv) GROUP BY invoice_id
), closeouts AS (
  SELECT id, advance_invoice_id FROM inv
  WHERE invoice_type_id = 3 AND advance_invoice_id IN (SELECT id FROM inv)
), paired AS (
  SELECT id FROM closeouts UNION SELECT advance_invoice_id FROM closeouts
), bal AS (
  SELECT i.id AS invoice_id, i.invoice_amount,
         coalesce(s.payments, 0) AS payments, coalesce(s.adjustments, 0) AS adjustments,
         coalesce(s.netting, 0) AS netting,
         i.invoice_amount + coalesce(s.payments, 0) + coalesce(s.adjustments, 0) + coalesce(s.netting, 0)
           AS remaining,
         i.is_posted, i.id IN (SELECT id FROM paired) AS is_paired
  FROM inv i LEFT JOIN sums s ON s.invoice_id = i.id
)
SELECT invoice_id, invoice_amount, payments, adjustments, netting, remaining,
       CASE WHEN is_posted THEN remaining ELSE 0 END AS posted_remaining,
       remaining - CASE WHEN is_posted THEN remaining ELSE 0 END AS unposted_remaining,
       is_paired, remaining <> 0 AND NOT is_paired AS include_record
FROM bal
"""

COMPANY_INTEREST_SQL = """
WITH p AS (
  SELECT * FROM (SELECT DISTINCT ON (participant_id) * FROM deck_interests)
  WHERE is_main_set AND close_date IS NULL
), t AS (
  SELECT *, lower(trim(deck_type)) AS dt,
         max(effective_date) OVER (PARTITION BY well_id, company_id, lower(trim(deck_type)), product_id) AS top
  FROM p
)
SELECT well_id, company_id, CASE WHEN dt = 'expense' THEN 'WI' WHEN dt = 'revenue' THEN 'NRI' END AS kind,
       product_id, max(effective_date) AS effective_date,
       CAST(sum(decimal_interest * 100) FILTER (WHERE owner_id = 'CO-' || company_id) AS DECIMAL(12, 8))
         AS interest_pct
FROM t WHERE effective_date = top
GROUP BY well_id, company_id, dt, product_id
HAVING count(*) FILTER (WHERE owner_id = 'CO-' || company_id) > 0
"""

CURRENT_OWNERSHIP_SQL = """
WITH p AS (SELECT DISTINCT ON (participant_id) * FROM deck_interests)
SELECT well_id, owner_id, deck_type_clean AS deck_type, interest_type_id, decimal_interest, effective_date,
       revision_number, deck_id, product_id, participant_id
FROM (
  SELECT *, lower(trim(p.deck_type)) AS deck_type_clean,
         row_number() OVER (PARTITION BY well_id, owner_id, lower(trim(p.deck_type)), interest_type_id
                            ORDER BY effective_date DESC, revision_number DESC, participant_id) AS rn
  FROM p WHERE NOT is_memo
) q WHERE rn = 1
"""

LEASE_NRI_SQL = "WITH ci AS (" + COMPANY_INTEREST_SQL + """)
, g AS (
  SELECT well_id, company_id,
         coalesce(max(interest_pct) FILTER (WHERE kind = 'WI' AND product_id IS NULL),
                  max(interest_pct) FILTER (WHERE kind = 'WI')) AS wi_pct,
         greatest(max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id = 'OIL'),
                  max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id IS NULL)) AS oil_nri_pct,
         greatest(max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id = 'GAS'),
                  max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id IS NULL)) AS gas_nri_pct,
         greatest(max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id = 'NGL'),
                  max(interest_pct) FILTER (WHERE kind = 'NRI' AND product_id IS NULL)) AS ngl_nri_pct
  FROM ci GROUP BY well_id, company_id
)
SELECT well_id, company_id, wi_pct, oil_nri_pct, gas_nri_pct, ngl_nri_pct,
       CASE WHEN wi_pct IS NULL THEN 75.0
            WHEN wi_pct > 0 AND oil_nri_pct IS NOT NULL
              THEN least(CAST(oil_nri_pct AS DOUBLE) / CAST(wi_pct AS DOUBLE) * 100, 85.0) END AS lease_nri_pct,
       coalesce(oil_nri_pct = gas_nri_pct AND gas_nri_pct = ngl_nri_pct, false) AS products_agree
FROM g
"""

AR_TRANSACTIONS_SQL = """
WITH inv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM ar_invoices)
  WHERE rn = 1
), det AS (SELECT DISTINCT ON (id) *, lower(trim(detail_kind)) AS kind FROM ar_details)
SELECT id AS transaction_id, 'invoice' AS transaction_type, id AS invoice_id, 1 AS sort_order,
       invoice_date AS transaction_date, invoice_amount AS amount, voucher_id, company_id, owner_id
FROM inv
UNION ALL
SELECT d.id, d.kind, d.invoice_id,
       CASE d.kind WHEN 'payment' THEN 2 WHEN 'adjustment' THEN 3 WHEN 'netting' THEN 4 END,
       d.detail_date, CASE WHEN d.kind = 'netting' THEN -d.amount ELSE d.amount END, d.voucher_id,
       i.company_id, i.owner_id
FROM det d JOIN inv i ON i.id = d.invoice_id
"""

INTEREST_TYPE_LABELS_SQL = """
SELECT interest_type_id,
       CASE interest_type_id WHEN 1 THEN 'WORKING_INTEREST' WHEN 2 THEN 'ROYALTY' WHEN 3 THEN 'OVERRIDING_ROYALTY'
            WHEN 4 THEN 'NET_REVENUE' WHEN 5 THEN 'OTHER' ELSE 'UNKNOWN_' || CAST(interest_type_id AS VARCHAR) END
         AS label,
       CASE interest_type_id WHEN 1 THEN 'WORKING_INTEREST' WHEN 2 THEN 'ROYALTY' WHEN 3 THEN 'OVERRIDING_ROYALTY'
            WHEN 4 THEN 'NET_REVENUE' WHEN 5 THEN 'OTHER' ELSE 'UNKNOWN_' || CAST(interest_type_id AS VARCHAR) END
         || '_' || CAST(interest_type_id AS VARCHAR) AS type_key,
       count(*) AS participant_count
FROM deck_interests GROUP BY interest_type_id
"""

OWNERSHIP_ON_DATE_SQL = """
SELECT participant_id, well_id, owner_id, lower(trim(deck_type)) AS deck_type, product_id, interest_type_id,
       decimal_interest, is_memo
FROM (SELECT DISTINCT ON (participant_id) * FROM deck_interests)
WHERE effective_date <= DATE '2024-06-30' AND (close_date IS NULL OR close_date >= DATE '2024-06-30')
"""

AR_AGING_SQL = "WITH b AS (" + AR_BALANCES_SQL + """)
, inv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) AS rn FROM ar_invoices)
  WHERE rn = 1
), a AS (
  SELECT b.invoice_id, i.company_id, i.owner_id, i.invoice_date,
         CAST(date_diff('day', i.invoice_date, DATE '2025-01-01') AS INTEGER) AS age_days, b.remaining
  FROM b JOIN inv i ON i.id = b.invoice_id WHERE b.include_record
)
SELECT *, CASE WHEN age_days <= 0 THEN remaining ELSE 0 END AS bucket_current,
       CASE WHEN age_days BETWEEN 1 AND 30 THEN remaining ELSE 0 END AS bucket_1_30,
       CASE WHEN age_days BETWEEN 31 AND 60 THEN remaining ELSE 0 END AS bucket_31_60,
       CASE WHEN age_days BETWEEN 61 AND 90 THEN remaining ELSE 0 END AS bucket_61_90,
       CASE WHEN age_days > 90 THEN remaining ELSE 0 END AS bucket_over_90
FROM a
"""

INVOICE_CHAINS_SQL = "WITH RECURSIVE b AS (" + AR_BALANCES_SQL + """)
, inv AS (
  SELECT id, advance_invoice_id AS parent FROM ar_invoices
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY synced_at DESC) = 1
), climb AS (
  SELECT id, id AS root, 0 AS depth FROM inv WHERE parent IS NULL OR parent NOT IN (SELECT id FROM inv)
  UNION ALL
  SELECT inv.id, climb.root, climb.depth + 1 FROM inv JOIN climb ON inv.parent = climb.id
), chains AS (
  SELECT root, count(*) AS n, sum(remaining) AS owed FROM climb JOIN b ON b.invoice_id = climb.id GROUP BY root
)
SELECT inv.id AS invoice_id, climb.root AS root_invoice_id, climb.depth, climb.id IS NULL AS in_loop,
       inv.parent IS NOT NULL AND coalesce(climb.depth = 0, false) AS names_missing_advance,
       b.invoice_amount, b.remaining, chains.n AS chain_invoices, chains.owed AS chain_remaining
FROM inv JOIN b ON b.invoice_id = inv.id LEFT JOIN climb ON climb.id = inv.id LEFT JOIN chains ON chains.root = climb.root
"""

OWNERSHIP_HISTORY_SQL = """
SELECT participant_id, well_id, company_id, owner_id, lower(trim(deck_type)) AS deck_type, deck_set_id, is_main_set,
       deck_id, revision_number, effective_date, close_date, product_id, interest_type_id,
       decimal_interest * 100 AS interest_pct, is_memo, close_date IS NULL AS is_open
FROM (SELECT DISTINCT ON (participant_id) * FROM deck_interests)
"""


def _net_production_sql() -> str:
    from welldeck.plans.production import PRODUCTION_DAILY_SQL

    return PRODUCTION_DAILY_SQL + """
, monthly AS (
  SELECT eid, date_trunc('month', allocation_date)::DATE AS month,
         sum(coalesce(oil_bbl, 0)) AS oil_bbl, sum(coalesce(gas_mcf, 0)) AS gas_mcf
  FROM daily WHERE eid IS NOT NULL GROUP BY 1, 2
), ci AS (""" + COMPANY_INTEREST_SQL + """)
, nri AS (
  SELECT well_id, company_id,
         CASE WHEN count(*) FILTER (WHERE product_id = 'OIL') > 0 THEN max(interest_pct) FILTER (WHERE product_id = 'OIL')
              ELSE max(interest_pct) FILTER (WHERE product_id IS NULL) END AS oil_nri_pct,
         CASE WHEN count(*) FILTER (WHERE product_id = 'GAS') > 0 THEN max(interest_pct) FILTER (WHERE product_id = 'GAS')
              ELSE max(interest_pct) FILTER (WHERE product_id IS NULL) END AS gas_nri_pct
  FROM ci WHERE kind = 'NRI' GROUP BY well_id, company_id
), acct AS (
  SELECT record_id AS well_id, right(trim(cost_center), 6) AS eid FROM wcur
  WHERE source_system = 'accounting' AND length(trim(cost_center)) >= 6
), by_eid AS (
  SELECT a.eid, n.company_id, max(n.oil_nri_pct) AS oil_nri_pct, max(n.gas_nri_pct) AS gas_nri_pct
  FROM nri n JOIN acct a USING (well_id) GROUP BY a.eid, n.company_id
)
SELECT m.eid, m.month, b.company_id, b.oil_nri_pct, b.gas_nri_pct,
       m.oil_bbl * CAST(b.oil_nri_pct AS DOUBLE) / 100 AS net_oil_bbl,
       m.gas_mcf * CAST(b.gas_nri_pct AS DOUBLE) / 100 AS net_gas_mcf,
       coalesce(m.oil_bbl * CAST(b.oil_nri_pct AS DOUBLE) / 100, 0)
         + coalesce(m.gas_mcf * CAST(b.gas_nri_pct AS DOUBLE) / 100, 0) / 6 AS net_boe
FROM monthly m JOIN by_eid b ON b.eid = m.eid
"""


NET_PRODUCTION_MONTHLY_SQL = _net_production_sql()
