"""Finance facts built line by line from the ledger, and the run that stores them all.

A stored fact follows its inputs. A refresh takes the lines published since the last one,
and the lines whose looked-up rows have changed. For the latter it keeps, beside the fact,
one digest per lookup key as it was last used; keys whose digest differs now have changed.
Only those lines are built anew, and only the journal months that hold them are written.

The fact is committed before the digests. A run that stops in between finds the same
changes again and builds the same rows, so nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.functions.identifiers import account_code
from welldeck.operators.dedup import is_true
from welldeck.operators.joins import spread_null_key
from welldeck.operators.storage import TableStore, cut_lineage, publish, table
from welldeck.plans.distributions import WHOLE, deck_revisions, split_lines
from welldeck.plans.finance import BALANCE_COLUMNS, balances, participants
from welldeck.plans.ledger import (
    CURRENT_LINES_SQL,
    STAMP,
    apply_ledger_batches,
    journal_month_part,
    layout_frame,
    party_of_line,
    stamp_micros,
    statement_accounts,
)
from welldeck.plans.payables import ap_payment_activity
from welldeck.plans.wells import staged_records
from welldeck.sources.feeds import Feeds

ACCOUNT = ["main_account", "sub_account"]
WORKING_INTEREST = [1]


@dataclass
class Lookup:
    """Rows that a fact looks up by columns of the ledger line."""

    name: str
    keys: list[str]
    rows: DataFrame

    def digests(self) -> DataFrame:
        """One row per key. It changes with any row of the key, and not with their order."""
        return self.rows.groupBy(*self.keys).agg(F.sum(F.xxhash64(*self.rows.columns).cast("decimal(38,0)")).alias("digest"))


class RepeatedKeyError(ValueError):
    """A fact would hold two rows with the same key."""


def _checked(rows: DataFrame, key: list[str], name: str) -> DataFrame:
    rows = cut_lineage(rows)
    # Keys are compared by a short hash first; only if one occurs twice are they compared themselves.
    alike = rows.groupBy(F.xxhash64(*key)).count().where("count > 1")
    repeated = None if alike.isEmpty() else rows.groupBy(*key).count().where("count > 1").first()
    if repeated is not None:
        raise RepeatedKeyError(f"{name}: {repeated.asDict()}")
    return rows


def refresh_line_fact(spark: SparkSession, source_dir: str, name: str, key: list[str], lookups: list[Lookup],
                      build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Brings the stored fact ``name`` up to date and returns it. ``build`` turns ledger
    lines into rows of the fact, which keep the line's ``id`` and ``journal_date``."""
    ledger = apply_ledger_batches(spark, source_dir, cuts=[])
    lines, head = ledger.read(), ledger.meta().get("high_water_mark")
    store = table(spark, source_dir, name)
    seen = {x.name: table(spark, source_dir, f"{name}_{x.name}_seen") for x in lookups}
    if lines is None:
        return build(Feeds(spark, source_dir).ledger_lines.drop("_operation_type").limit(0))
    how = {"meta": {"high_water_mark": head}, "cluster_by": ["company_id", "journal_date"]}
    if store.latest() is None or any(s.latest() is None for s in seen.values()):
        store.write_partitions(_checked(build(lines), key, name), journal_month_part(), **how)
        changed = {x.name: True for x in lookups}
    else:
        mark = store.meta()["high_water_mark"]
        ids = [Feeds(spark, source_dir).ledger_lines.where(stamp_micros(F.col(STAMP)) > F.lit(mark)).select("id")] if head > mark else []
        changed = {}
        for x in lookups:
            # Both sides have one row per key, so an unchanged key gives the same row twice.
            both = x.digests().unionByName(seen[x.name].read())
            keys = cut_lineage(both.groupBy(*both.columns).count().where("count = 1").select(*x.keys).distinct())
            changed[x.name] = not keys.isEmpty()
            if changed[x.name]:
                ids.append(lines.join(keys, x.keys, "left_semi").select("id"))
        if ids:
            ids = cut_lineage(reduce(DataFrame.unionAll, ids).distinct())
            store.upsert(_checked(build(lines.join(ids, "id", "left_semi")), key, name), ids, ["id"], journal_month_part(), **how)
    for x in lookups:
        if changed[x.name]:
            seen[x.name].write(x.digests())
    return store.read()


def accounting_wells(feeds: Feeds) -> DataFrame:
    """Well key and name of each current accounting record."""
    records = staged_records(feeds.well_sources.where(F.col("source_system") == "accounting"))
    return records.select(F.col("record_id").alias("well_id"), "eid", "well_name")


def _accounts(feeds: Feeds) -> DataFrame:
    return statement_accounts(layout_frame(feeds.los_sheet)).select(*ACCOUNT, "account_name", "report_header", "product", "value_type")


def with_names(lines: DataFrame, accounts: DataFrame, wells: DataFrame) -> DataFrame:
    """Lines with the name of their account and the key and name of their well, where known."""
    named = lines.join(accounts, ACCOUNT, "left").withColumn("__well", spread_null_key(F.col("well_id"), F.col("id")))
    return named.join(wells.withColumnRenamed("well_id", "__well"), "__well", "left").drop("__well").withColumn(
        "account_code", account_code(F.col("main_account"), F.col("sub_account")))


ENRICHED_COLUMNS = ["id", "company_id", "account_code", "account_name", "report_header", "well_id", "eid", "well_name", "party_type",
                    "party_id", "journal_date", "gross_value", "net_value", "is_posted"]


def enriched_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ledger lines with the account, well and party behind their keys."""
    feeds = Feeds(spark, source_dir)
    accounts, wells = _accounts(feeds), accounting_wells(feeds)
    return refresh_line_fact(
        spark, source_dir, "fct_enriched_ledger", ["id"], [Lookup("accounts", ACCOUNT, accounts), Lookup("wells", ["well_id"], wells)],
        lambda lines: with_names(lines, accounts, wells).select("*", *party_of_line()).select(*ENRICHED_COLUMNS))


def _split_fact(spark: SparkSession, source_dir: str, name: str, deck_type: str, interest_types: list[int] | None, headers: list[str],
                columns: list) -> DataFrame:
    """A fact of posted value lines under the given statement headers, split among owners."""
    feeds = Feeds(spark, source_dir)
    accounts, wells = _accounts(feeds), accounting_wells(feeds)
    owners = participants(feeds.deck_interests).where(F.col("deck_type") == deck_type)
    revisions = deck_revisions(feeds.deck_interests, deck_type, interest_types)
    wanted = reduce(lambda a, b: a | b, [F.upper("report_header").contains(h) for h in headers])

    def build(lines: DataFrame) -> DataFrame:
        named = with_names(lines, accounts, wells).where(is_true(F.col("is_posted")) & wanted & (F.col("value_type") == "NET VALUE AMT"))
        product = F.when(F.col("product").isin("OIL", "GAS", "NGL"), F.col("product"))
        kept = named.select("id", "company_id", "voucher_id", "well_id", "eid", "well_name", "account_code", "account_name",
                            product.alias("product_id"), *party_of_line(), "journal_date", "accrual_date", "cash_date", "gross_value")
        return split_lines(kept, revisions).select("*", *columns).drop("cash_date")

    return refresh_line_fact(
        spark, source_dir, name, ["id", "participant_id"],
        [Lookup("accounts", ACCOUNT, accounts), Lookup("wells", ["well_id"], wells), Lookup("decks", ["well_id"], owners)], build)


def revenue_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted revenue lines split among the owners of the revenue deck in force on their
    accrual date. What no owner gets is held back, with the reason."""
    reason = F.when(F.col("owner_id").isNull(), F.when(F.col("well_id").isNull(), "NO_WELL").when(
        F.col("revision_id").isNull(), "NO_DECK").otherwise("UNASSIGNED_INTEREST"))
    status = F.when(F.col("owner_id").isNull(), "SUSPENDED").when(F.col("cash_date").isNotNull(), "PAID").otherwise("ACCRUED")
    return _split_fact(spark, source_dir, "fct_revenue_distribution", "revenue", None, ["REVENUE"],
                       [status.alias("payment_status"), reason.alias("suspense_reason")])


def jib_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted expense and capital lines split among the working interests of the expense deck
    in force on their accrual date. The company's own share is marked; it bills the others."""
    own = F.coalesce(F.col("owner_id") == F.concat(F.lit("CO-"), F.col("company_id")), F.lit(False))
    return _split_fact(spark, source_dir, "fct_jib_billing", "expense", WORKING_INTEREST, ["OPERATING EXPENSE", "CAPITAL"],
                       [own.alias("is_own_share")])


def ar_balance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    found = balances(feeds.ar_invoices, feeds.ar_details).select(*BALANCE_COLUMNS)
    return publish(spark, source_dir, "fct_ar_balances", _checked(found, ["invoice_id"], "fct_ar_balances"), cluster_by=["invoice_id"])


def finance_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the five finance facts and returns their control totals. The three that have a
    row for each ledger line take only what has changed; bills and receivables depend on
    all lines of their party or invoice and are built whole."""
    facts = [
        ("enriched_ledger", enriched_ledger, "net_value"), ("revenue_distribution", revenue_distribution, "owner_amount"),
        ("jib_billing", jib_billing, "owner_amount"), ("ap_payment_activity", ap_payment_activity, "amount_remaining"),
        ("ar_balances", ar_balance_fact, "remaining"),
    ]
    totals = []
    for name, job, amount in facts:
        rows = job(spark, source_dir)
        lost = F.count_if(F.col("well_id").isNotNull() & F.col("eid").isNull()) if "eid" in rows.columns else F.lit(None)
        totals.append(rows.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias(
            "amount_total"), lost.cast("long").alias("unresolved_wells")).select(F.lit(name).alias("fact_name"), "*"))
    return reduce(DataFrame.unionAll, totals)


# Reference SQL (DuckDB dialect).
_NAMED_LINES_SQL = CURRENT_LINES_SQL + """
, sheet AS (
  SELECT _line, name AS account_name, trim(value_type) AS value_type,
         TRY_CAST(trim(split_part(account, '/', 1)) AS INTEGER) AS m, TRY_CAST(trim(split_part(account, '/', 2)) AS INTEGER) AS s,
         last_value(report_header IGNORE NULLS) OVER (ORDER BY _line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS report_header
  FROM los_sheet
), accounts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY m, s ORDER BY _line) AS n FROM sheet WHERE m IS NOT NULL AND s IS NOT NULL) WHERE n = 1
), well_versions AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, coalesce(is_deleted, false) DESC, eid ASC NULLS LAST) AS n
  FROM well_sources WHERE source_system = 'accounting'
), wells AS (
  SELECT record_id, coalesce(nullif(trim(eid), ''), CASE WHEN length(trim(cost_center)) >= 6 THEN right(trim(cost_center), 6) END) AS eid,
         nullif(trim(well_name), '') AS well_name
  FROM well_versions WHERE n = 1 AND NOT coalesce(is_deleted, false)
), named AS (
  SELECT l.*, main_account || ' / ' || sub_account AS account_code, account_name, report_header, value_type, w.eid, w.well_name
  FROM lines l LEFT JOIN accounts a ON a.m = main_account AND a.s = sub_account LEFT JOIN wells w ON w.record_id = l.well_id
)
"""

ENRICHED_LEDGER_SQL = _NAMED_LINES_SQL + """
SELECT id, company_id, account_code, account_name, report_header, well_id, eid, well_name,
       CASE WHEN entity_company_id IS NOT NULL THEN 'company' WHEN entity_owner_id IS NOT NULL THEN 'owner'
            WHEN entity_purchaser_id IS NOT NULL THEN 'purchaser' WHEN entity_vendor_id IS NOT NULL THEN 'vendor' END AS party_type,
       coalesce(entity_company_id, entity_owner_id, entity_purchaser_id, entity_vendor_id) AS party_id,
       journal_date, gross_value, net_value, is_posted
FROM named
"""


def _split_sql(deck_type: str, headers: str, interests: str) -> str:
    """Every line against every revision of its well, then largest remainders by rank."""
    return _NAMED_LINES_SQL + f"""
, value_lines AS (
  SELECT id, well_id, accrual_date, gross_value, CAST(floor(abs(gross_value) * 100) AS HUGEINT) AS cents,
         CASE WHEN report_header LIKE '%OIL%' THEN 'OIL' WHEN report_header LIKE '%GAS%' THEN 'GAS'
              WHEN report_header LIKE '%NGL%' THEN 'NGL' END AS product
  FROM named WHERE is_posted AND value_type = 'NET VALUE AMT' AND regexp_matches(upper(report_header), '{headers}')
), shares AS (
  SELECT DISTINCT ON (participant_id) participant_id, owner_id, well_id, product_id, effective_date, close_date, revision_number, revision_id,
         CAST(round(decimal_interest * {WHOLE}) AS HUGEINT) AS share
  FROM deck_interests WHERE lower(trim(deck_type)) = '{deck_type}' AND is_main_set AND NOT is_memo AND round(decimal_interest * {WHOLE}) > 0 {interests}
), revisions AS (
  SELECT DISTINCT ON (well_id, product_id, effective_date) *
  FROM (SELECT well_id, product_id, effective_date, revision_number, revision_id,
               CASE WHEN bool_and(close_date IS NOT NULL) THEN max(close_date) END AS close_date, sum(share) AS assigned FROM shares GROUP BY ALL)
  ORDER BY well_id, product_id, effective_date, revision_number DESC, revision_id DESC
), newest AS (
  SELECT l.id, r.*, row_number() OVER (PARTITION BY l.id, r.product_id ORDER BY r.effective_date DESC) AS n, l.accrual_date
  FROM value_lines l JOIN revisions r ON r.well_id = l.well_id AND r.effective_date <= l.accrual_date AND (r.product_id IS NULL OR r.product_id = l.product)
), chosen AS (
  SELECT DISTINCT ON (id) * FROM newest WHERE n = 1 AND (close_date IS NULL OR close_date >= accrual_date)
  ORDER BY id, product_id NULLS LAST
), parts AS (
  SELECT l.id, l.cents, l.gross_value, s.participant_id, s.owner_id, s.share,
         greatest(c.assigned, CASE WHEN {WHOLE} - c.assigned > 100 THEN {WHOLE} ELSE c.assigned END) AS whole
  FROM value_lines l JOIN chosen c ON c.id = l.id JOIN shares s
    ON (s.revision_id, s.well_id, s.effective_date, s.revision_number) = (c.revision_id, c.well_id, c.effective_date, c.revision_number)
   AND s.product_id IS NOT DISTINCT FROM c.product_id
  UNION ALL
  SELECT l.id, l.cents, l.gross_value, NULL, NULL, {WHOLE} - coalesce(c.assigned, 0), {WHOLE}
  FROM value_lines l LEFT JOIN chosen c ON c.id = l.id WHERE {WHOLE} - coalesce(c.assigned, 0) > 100
), placed AS (
  SELECT *, cents - sum(cents * share // whole) OVER (PARTITION BY id) AS spare,
         row_number() OVER (PARTITION BY id ORDER BY cents * share % whole DESC, participant_id NULLS FIRST) AS place
  FROM parts
)
SELECT id, participant_id, owner_id, sign(gross_value) * (cents * share // whole + (place <= spare)::INT) / 100 AS owner_amount FROM placed
"""


REVENUE_DISTRIBUTION_SQL = _split_sql("revenue", "REVENUE", "")
JIB_BILLING_SQL = _split_sql("expense", "OPERATING EXPENSE|CAPITAL", "AND interest_type_id = 1")
