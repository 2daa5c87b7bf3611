"""General ledger: change-feed merge, statement layout, lease operating
statement, value/volume rows, balance check, party resolution and profiling.

The ledger is the largest table and arrives as a change feed: updates and
deletes come later under the same line id. ``current_lines`` reduces the feed to
one surviving version per id with a single shuffle on the id. The statement
layout is a small spreadsheet. Joins to it and to well dimensions are left to
adaptive execution, which broadcasts the smaller side when its runtime size allows
and splits the skewed field-office well otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from welldeck.functions.dates import month_start, reporting_window_start
from welldeck.functions.identifiers import account_code, eid_from_cost_center
from welldeck.operators.checks import report_warning
from welldeck.operators.dedup import best_record, is_true
from welldeck.operators.storage import publish, table
from welldeck.sources.feeds import Feeds

AS_OF = dt.date(2025, 1, 1)
STAMP = "_flow_published_at"
BATCH_CUTS = [dt.datetime(2023, 1, 1)]
BALANCE_TOLERANCE = 0.01

LINE_COLUMNS = [
    "id", "company_id", "main_account", "sub_account", "voucher_id", "well_id",
    "journal_date", "gross_value", "net_value", "is_posted", STAMP,
]

# Statement categories by section header, first match wins.
CATEGORY_RULES = [
    ("REVENUE", "Revenue"),
    ("TAX", "Production & Ad Valorem Taxes"),
    ("OPERATING EXPENSE", "Lease Operating Expenses"),
]


def stamp_micros(c: Column) -> Column:
    """Microseconds since the epoch of a zone-less stamp (exact, zone-independent)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def _is_delete(c: Column) -> Column:
    return F.coalesce(F.lower(c) == "d", F.lit(False))


# ---------------------------------------------------------------------------
# Change feed
# ---------------------------------------------------------------------------
# What decides between versions of a line with the same stamp: the greatest value wins,
# column by column, and a null comes last.
VERSION_TIE_BREAKS = [
    "gross_value", "net_value", "is_posted", "journal_date", "accrual_date", "cash_date", "company_id", "main_account",
    "sub_account", "voucher_id", "well_id", "location_well_id", "entity_company_id", "entity_owner_id",
    "entity_purchaser_id", "entity_vendor_id", "description", "gross_volume", "net_volume", "source_module", "_operation_type",
]


def version_order() -> list[Column]:
    """Newest stamp first; on an equal stamp a delete wins, then ``VERSION_TIE_BREAKS``."""
    return [F.col(STAMP).desc(), _is_delete(F.col("_operation_type")).desc(),
            *[F.col(c).desc_nulls_last() for c in VERSION_TIE_BREAKS]]


def version_order_sql() -> str:
    """The same order as an SQL ``ORDER BY`` list (for the reference SQL)."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_TIE_BREAKS)
    return f"{STAMP} DESC, CASE WHEN lower(_operation_type) = 'd' THEN 1 ELSE 0 END DESC, {ties}"


def pick_versions(feed: DataFrame) -> DataFrame:
    """Per line id the newest version (see ``version_order``)."""
    return best_record(feed, ["id"], version_order())


def current_lines(feed: DataFrame) -> DataFrame:
    """Surviving lines after the whole feed: one row per id, deletes removed."""
    latest = pick_versions(feed)
    return latest.where(~_is_delete(F.col("_operation_type"))).drop("_operation_type")


def journal_month_part() -> Column:
    return F.date_format("journal_date", "yyyy-MM")


def apply_batch(store, batch: DataFrame, meta: dict) -> None:
    """Merge one batch into the stored ledger, rewriting only the journal months
    that hold a changed line before or after the batch (a late update can move a
    line between months, so both sides count)."""
    latest = pick_versions(batch)
    live = latest.where(~_is_delete(F.col("_operation_type"))).drop("_operation_type")
    store.upsert(live, None, ["id"], journal_month_part(), meta=meta, cluster_by=["id"], source=batch)


def _batch_rows(feed: DataFrame, mark, hi):
    batch = feed
    if hi is not None:
        cut = F.lit(hi.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        batch = batch.where(F.col(STAMP) < cut)
    if mark is not None:
        batch = batch.where(stamp_micros(F.col(STAMP)) > F.lit(mark))
    return batch


def apply_ledger_batches(spark: SparkSession, source_dir: str, cuts=BATCH_CUTS):
    """Apply the feed batch by batch to the stored ledger table.

    Each batch takes only rows strictly newer than the stored high-water mark,
    writes a new table version and commits the new mark with it, so a stopped
    run resumes at the first unfinished batch and a completed batch is never
    applied twice. Returns the store.
    """
    store = table(spark, source_dir, "ledger_current")
    feed = Feeds(spark, source_dir).ledger_lines
    bounds = [None, *cuts, None]
    for hi in bounds[1:]:
        batch = _batch_rows(feed, store.meta().get("high_water_mark"), hi)
        new_mark = batch.agg(F.max(stamp_micros(F.col(STAMP))).alias("m")).first()["m"]
        if new_mark is not None:
            apply_batch(store, batch, {"high_water_mark": new_mark, "batch_end": str(hi)})
    return store


# ---------------------------------------------------------------------------
# Statement layout
# ---------------------------------------------------------------------------
def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def layout_frame(sheet: DataFrame) -> DataFrame:
    """Spreadsheet rows to an account map: section numbers and headers filled
    down in sheet order, row-type flags, product and unit of measure.

    The sheet has a fixed size (one row per layout line), so the fill-down runs
    as one ordered window over the whole sheet.
    """
    w = Window.orderBy("_line").rowsBetween(Window.unboundedPreceding, 0)
    line = F.when(F.trim("line") != "", F.trim("line"))
    filled = sheet.select(
        "*",
        _try_int(F.last(line, ignorenulls=True).over(w)).alias("section_line"),
        F.last("report_header", ignorenulls=True).over(w).alias("filled_header"),
    )
    logic = F.trim(F.col("logic"))
    kept = filled.where(~(F.coalesce(logic.startswith("TITLE ONLY"), F.lit(False)) & F.col("account").isNull()))
    acct = F.trim(F.col("account"))
    has_slash = acct.contains("/")
    header = F.upper(F.col("filled_header"))
    product = (
        F.when(header.contains("OIL"), F.lit("OIL"))
        .when(header.contains("GAS"), F.lit("GAS"))
        .when(header.contains("NGL") | header.contains("LIQUID"), F.lit("NGL"))
        .when(header.contains("BOE"), F.lit("BOE"))
        .otherwise(F.lit("OTHER"))
    )
    value_type = F.trim(F.col("value_type"))
    uom = (
        F.when(value_type == "NET QTY AMT",
               F.when(product == "OIL", F.lit("BARRELS"))
               .when(product == "GAS", F.lit("MCF"))
               .when(product == "NGL", F.lit("GALLONS")))
        .when(value_type == "NET VALUE AMT", F.lit("DOLLARS"))
    )
    return kept.select(
        "_line",
        "section_line",
        F.col("filled_header").alias("report_header"),
        acct.alias("account_code"),
        F.when(has_slash, _try_int(F.trim(F.split_part(acct, F.lit("/"), F.lit(1))))).alias("main_account"),
        F.when(has_slash, _try_int(F.trim(F.split_part(acct, F.lit("/"), F.lit(2))))).alias("sub_account"),
        "name",
        F.coalesce(logic == "SUBTRACT", F.lit(False)).alias("is_subtract"),
        F.coalesce(F.col("logic").contains("HIDDEN ROW"), F.lit(False)).alias("is_hidden"),
        F.coalesce(logic.startswith("CALC") | logic.startswith("SUM"), F.lit(False)).alias("is_calculated"),
        product.alias("product"),
        uom.alias("unit_of_measure"),
        value_type.alias("value_type"),
    )


def statement_category(header: Column) -> Column:
    h = F.upper(header)
    out = F.lit("Other")
    for needle, label in reversed(CATEGORY_RULES):
        out = F.when(h.contains(needle), F.lit(label)).otherwise(out)
    return out


def statement_accounts(layout: DataFrame) -> DataFrame:
    """One layout row per (main, sub) account (first in sheet order)."""
    rows = layout.where(F.col("main_account").isNotNull() & F.col("sub_account").isNotNull())
    one = best_record(rows, ["main_account", "sub_account"], [F.col("_line").asc()])
    return one.select(
        "main_account", "sub_account", "is_subtract", "report_header", "product", "value_type",
        "is_hidden", F.col("name").alias("account_name"),
        statement_category(F.col("report_header")).alias("los_category"),
    )


def statement_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posted lines on statement accounts, signed for subtract accounts."""
    joined = lines.where(is_true(F.col("is_posted"))).join(
        accounts, ["main_account", "sub_account"], "inner"
    )
    sign = F.when(F.col("is_subtract"), F.lit(-1)).otherwise(F.lit(1))

    def signed(c: str) -> Column:
        return (F.col(c) * sign).cast("decimal(19,4)")

    return joined.select(
        "id", "company_id", "well_id", "journal_date",
        month_start(F.col("journal_date")).alias("journal_month"),
        account_code(F.col("main_account"), F.col("sub_account")).alias("account_code"),
        "los_category",
        signed("gross_value").alias("los_gross_amount"),
        signed("net_value").alias("los_net_amount"),
        signed("gross_volume").alias("los_gross_volume"),
        "main_account", "sub_account", "product", "value_type", "is_hidden",
        "net_volume", "gross_volume", "report_header", "account_name",
    )


STATEMENT_COLUMNS = [
    "id", "company_id", "well_id", "journal_date", "journal_month", "account_code",
    "los_category", "los_gross_amount", "los_net_amount", "los_gross_volume",
]


def accounting_well_eids(well_raw: DataFrame) -> DataFrame:
    """Accounting well record id to EID (last six characters of its cost centre)."""
    from welldeck.plans.wells import current_records

    acct = current_records(well_raw.where(F.col("source_system") == "accounting"))
    return acct.select(
        F.col("record_id").alias("well_id"),
        eid_from_cost_center(F.col("cost_center")).alias("eid"),
    ).where(F.col("eid").isNotNull())


def statement_monthly(statement: DataFrame, well_eids: DataFrame) -> DataFrame:
    """Category sums per EID and month. The lines are summed per well record first,
    so a well that holds a large share of them reaches the join as one row a month."""
    def cat_sum(label: str) -> Column:
        return F.sum(F.when(F.col("los_category") == label, F.col("los_gross_amount"))
                     .otherwise(F.lit(0).cast("decimal(19,4)")))

    per_well = statement.groupBy("well_id", "journal_month").agg(
        cat_sum("Revenue").alias("los_revenue"),
        cat_sum("Lease Operating Expenses").alias("los_loe"),
        cat_sum("Production & Ad Valorem Taxes").alias("los_taxes"),
        F.sum("los_gross_amount").alias("los_net_income"),
    )
    return per_well.join(well_eids, "well_id").groupBy("eid", "journal_month").agg(
        *[F.sum(c).cast("decimal(29,4)").alias(c) for c in ["los_revenue", "los_loe", "los_taxes", "los_net_income"]],
    )


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_lines(Feeds(spark, source_dir).ledger_lines)


def _layout(spark: SparkSession, source_dir: str) -> DataFrame:
    return layout_frame(Feeds(spark, source_dir).los_sheet)


def statement_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement_lines(_lines(spark, source_dir), statement_accounts(_layout(spark, source_dir)))


def statement_monthly_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = Feeds(spark, source_dir)
    return statement_monthly(statement_frame(spark, source_dir), accounting_well_eids(feeds.well_sources))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------
def ledger_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    store = apply_ledger_batches(spark, source_dir)
    return store.read().select(*LINE_COLUMNS)


def statement_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    out = publish(spark, source_dir, "los_account_map", _layout(spark, source_dir))
    return out.select(
        "_line", "section_line", "report_header", "account_code", "main_account", "sub_account",
        "name", "is_subtract", "is_hidden", "is_calculated", "product", "unit_of_measure",
    )


def operating_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    stmt = statement_frame(spark, source_dir).select(*STATEMENT_COLUMNS)
    return publish(spark, source_dir, "fct_los", stmt,
                   cluster_by=["company_id", "journal_date", "los_category"])


def operating_statement_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return statement_monthly_frame(spark, source_dir)


def ledger_value_volume_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value rows for every posted statement line and volume rows for quantity
    accounts, produced from one scan by exploding two conditional structs."""
    lines = _lines(spark, source_dir).where(is_true(F.col("is_posted")))
    accounts = statement_accounts(_layout(spark, source_dir)).select("main_account", "sub_account", "value_type")
    joined = lines.join(accounts, ["main_account", "sub_account"], "inner")
    code = account_code(F.col("main_account"), F.col("sub_account"))
    rows = F.array(
        F.struct(F.lit("value").alias("row_type"), code.alias("account_label"), F.col("gross_value").alias("amount")),
        F.when(F.col("value_type") == "NET QTY AMT",
               F.struct(F.lit("volume").alias("row_type"), F.concat(code, F.lit("-Vol")).alias("account_label"),
                        F.col("gross_volume").alias("amount"))),
    )
    exploded = joined.select("id", "company_id", "journal_date", F.explode(F.array_compact(rows)).alias("r"))
    return exploded.select("id", F.col("r.row_type").alias("row_type"), "company_id", "journal_date",
                           F.col("r.account_label").alias("account_label"), F.col("r.amount").alias("amount"))


def balance_check(lines: DataFrame) -> DataFrame:
    posted = lines.where(is_true(F.col("is_posted")))
    zero = F.lit(0).cast("decimal(19,4)")
    agg = posted.groupBy("company_id", "journal_date").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.sum(F.when(F.col("net_value") > 0, F.col("net_value")).otherwise(zero)).alias("total_debits"),
        F.sum(F.when(F.col("net_value") < 0, F.abs("net_value")).otherwise(zero)).alias("total_credits"),
        F.abs(F.sum("net_value")).alias("imbalance"),
    )
    return agg.where(F.col("imbalance") > BALANCE_TOLERANCE).select(
        "company_id", "journal_date", "entry_count",
        *[F.col(c).cast("decimal(29,4)").alias(c) for c in ["total_debits", "total_credits", "imbalance"]],
    )


def ledger_daily_balance_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-days whose posted lines do not net to zero (a warning check)."""
    return report_warning("ledger_daily_balance_check", balance_check(_lines(spark, source_dir)))


# The party keys of a line and the kind of party each names; the first one set counts.
PARTY_KEYS = [("entity_company_id", "company"), ("entity_owner_id", "owner"),
              ("entity_purchaser_id", "purchaser"), ("entity_vendor_id", "vendor")]


def party_of_line() -> list[Column]:
    """``party_type`` and ``party_id`` of a ledger line; null without a party."""
    kind = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(label)) for c, label in PARTY_KEYS])
    return [kind.alias("party_type"), F.coalesce(*[F.col(c) for c, _ in PARTY_KEYS]).alias("party_id")]


def ledger_party_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve the party of each line from four optional keys with coalesces on
    the line itself (no join back to the ledger)."""
    lines = _lines(spark, source_dir)
    return lines.select(
        "id", *party_of_line(),
        sum(F.col(c).isNotNull().cast("int") for c, _ in PARTY_KEYS).cast("int").alias("party_key_count"),
        account_code(F.col("main_account"), F.col("sub_account")).alias("account_code"),
        month_start(F.col("journal_date")).alias("journal_month"),
        month_start(F.col("accrual_date")).alias("accrual_month"),
        month_start(F.col("cash_date")).alias("cash_month"),
        F.year("journal_date").alias("journal_year"),
    )


def approx_wells_per_account_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct wells per account-month with HyperLogLog++: bounded memory per
    group even for the field-office well that carries a tenth of the lines."""
    lines = _lines(spark, source_dir).where(F.col("well_id").isNotNull())
    return lines.groupBy("main_account", "sub_account", month_start(F.col("journal_date")).alias("journal_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("well_id", 0.01).alias("approx_wells"),
    )


def ledger_most_repeated_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five ids by row count in the raw feed (a top-k report)."""
    feed = Feeds(spark, source_dir).ledger_lines
    counts = feed.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(STAMP).alias("distinct_stamps")
    )
    top = counts.orderBy(F.col("n_rows").desc(), F.col("id").asc()).limit(5)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("n_rows").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "id", "n_rows", "distinct_stamps")


PROFILE_COLUMNS = ["company_id", "source_module", "_operation_type", "is_posted"]


def profile_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Value frequencies of categorical columns in one scan (stack, then count)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ]))
    stacked = df.select(pairs.alias("p")).select("p.column_name", "p.value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def ledger_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_values(Feeds(spark, source_dir).ledger_lines, PROFILE_COLUMNS)


def company_account_list(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = _lines(spark, source_dir)
    agg = lines.groupBy("company_id", "main_account", "sub_account").agg(
        F.min("journal_date").alias("first_journal_date"),
        F.max("journal_date").alias("last_journal_date"),
    )
    return agg.select(
        "company_id", "main_account", "sub_account",
        account_code(F.col("main_account"), F.col("sub_account")).alias("account_code"),
        "first_journal_date", "last_journal_date",
    )


DEFAULT_DESCRIPTION = "No Description"


def describe_defaults(c: Column) -> tuple[Column, Column]:
    t = F.trim(c)
    defaulted = c.isNull() | (t == "") | (t == ".")
    return F.when(defaulted, F.lit(DEFAULT_DESCRIPTION)).otherwise(c), defaulted


def ledger_description_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    clean, defaulted = describe_defaults(F.col("description"))
    return _lines(spark, source_dir).select("id", clean.alias("description_clean"), defaulted.alias("is_defaulted"))


# Interest type and expense class of statement accounts by section and name.
def account_classes(accounts: DataFrame) -> DataFrame:
    name = F.upper(F.col("name"))
    header = F.upper(F.col("report_header"))
    statement_type = (
        F.when(header.contains("CAPITAL"), F.lit("CAPITAL"))
        .when(header.contains("REVENUE"), F.lit("REVENUE"))
        .when(header.contains("TAX") | header.contains("EXPENSE"), F.lit("EXPENSE"))
        .otherwise(F.lit("OTHER"))
    )
    interest_type = (
        F.when(header.contains("REVENUE") | header.contains("TAX"), F.lit("NRI"))
        .otherwise(F.lit("WI"))
    )
    expense_class = (
        F.when(header.contains("CAPITAL") & name.contains("INTANGIBLE"), F.lit("INTANGIBLE_CAPITAL"))
        .when(header.contains("CAPITAL") & name.contains("TANGIBLE"), F.lit("TANGIBLE_CAPITAL"))
        .when(header.contains("CAPITAL"), F.lit("CAPITAL"))
        .when(header.contains("TAX"), F.lit("TAX"))
        .when(header.contains("OPERATING EXPENSE") & (name.contains("WORKOVER") | name.contains("REPAIR")), F.lit("NON_RECURRING_LOE"))
        .when(header.contains("OPERATING EXPENSE"), F.lit("RECURRING_LOE"))
        .when(header.contains("REVENUE") & F.col("is_subtract"), F.lit("REVENUE_DEDUCTION"))
        .when(header.contains("REVENUE"), F.lit("REVENUE"))
        .otherwise(F.lit("OTHER"))
    )
    return accounts.select(
        "*",
        statement_type.alias("statement_type"),
        interest_type.alias("interest_type"),
        expense_class.alias("expense_class"),
    )


def classify_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account seen in the layout or the ledger, with its statement
    type, category, section title and order, interest type, commodity and
    expense class. Ledger accounts absent from the layout are kept as 'Other'."""
    layout = _layout(spark, source_dir).where(F.col("main_account").isNotNull() & F.col("sub_account").isNotNull())
    per_account = layout.groupBy("main_account", "sub_account").agg(
        F.min("_line").alias("layout_order"),
        F.min_by("name", "_line").alias("name"),
        F.min_by("report_header", "_line").alias("report_header"),
        F.min_by("section_line", "_line").alias("section_line"),
        F.min_by("product", "_line").alias("product"),
        F.min_by("value_type", "_line").alias("value_type"),
        F.bool_or("is_subtract").alias("is_subtract"),
        F.bool_or("is_hidden").alias("is_hidden"),
    )
    used = Feeds(spark, source_dir).ledger_lines.select("main_account", "sub_account").distinct()
    allacc = used.join(per_account, ["main_account", "sub_account"], "full")
    classed = account_classes(allacc.withColumn("is_subtract", F.coalesce("is_subtract", F.lit(False))))
    return classed.select(
        "main_account", "sub_account",
        account_code(F.col("main_account"), F.col("sub_account")).alias("account_code"),
        F.coalesce("name", F.lit("Unmapped account")).alias("account_name"),
        F.col("report_header").isNotNull().alias("on_statement"),
        "statement_type",
        statement_category(F.col("report_header")).alias("los_category"),
        F.col("report_header").alias("section_title"),
        F.col("section_line").alias("section_order"),
        "layout_order",
        "interest_type",
        F.when(F.col("product").isin("OIL", "GAS", "NGL"), F.col("product")).alias("commodity"),
        F.when(F.col("value_type") == "NET QTY AMT", F.lit("VOLUME")).when(F.col("value_type").isNotNull(), F.lit("VALUE")).alias("measure"),
        "expense_class",
        "is_subtract",
        F.coalesce("is_hidden", F.lit(False)).alias("is_hidden"),
    )


NGL_GALLONS_PER_BBL = 42.0


def engineering_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted statement lines inside the three-year reporting window for
    engineering: capital split into intangible and tangible by the layout row's
    name, volumes negated to production sign, NGL gallons converted to barrels."""
    start = reporting_window_start(AS_OF)
    stmt = statement_frame(spark, source_dir).where(F.col("journal_date") > F.lit(start))
    header = F.upper(F.col("report_header"))
    name = F.upper(F.coalesce(F.col("account_name"), F.lit("")))
    is_capital = header.contains("CAPITAL")
    tangible = name.contains("TANGIBLE") & ~name.contains("INTANGIBLE")
    volume = -F.col("gross_volume")
    ngl_bbl = F.when(F.col("product") == "NGL", volume / F.lit(NGL_GALLONS_PER_BBL))
    return stmt.select(
        "id", "company_id", "well_id", "journal_date", "journal_month", "account_code", "los_category",
        "los_gross_amount", "los_net_amount",
        is_capital.alias("is_capital"),
        F.when(is_capital & ~tangible, F.col("los_gross_amount")).alias("intangible_capital"),
        F.when(is_capital & tangible, F.col("los_gross_amount")).alias("tangible_capital"),
        F.when(F.col("value_type") == "NET QTY AMT", volume).cast("decimal(19,4)").alias("volume"),
        F.when(F.col("value_type") == "NET QTY AMT", ngl_bbl).cast("double").alias("ngl_bbl"),
        "product",
    )


def incremental_statement_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly chain: merge each ledger batch, then refresh the stored statement.

    The statement store keeps its own high-water mark. Each refresh takes the
    ledger lines published after that mark, removes their ids from the stored
    statement (covering deletes and lines that no longer qualify) and inserts
    those that qualify now. A rerun finds nothing newer and changes nothing. A
    fingerprint of the layout is stored too; when it differs, all lines are redone.
    """
    accounts = statement_accounts(_layout(spark, source_dir))
    layout = str(accounts.agg(F.bit_xor(F.xxhash64(*accounts.columns))).first()[0])
    stmt_store = table(spark, source_dir, "fct_los_incremental")
    feed = Feeds(spark, source_dir).ledger_lines
    bounds = [None, *BATCH_CUTS, None]
    ledger_store = table(spark, source_dir, "ledger_current")
    for hi in bounds[1:]:
        batch = _batch_rows(feed, ledger_store.meta().get("high_water_mark"), hi)
        batch_mark = batch.agg(F.max(stamp_micros(F.col(STAMP))).alias("m")).first()["m"]
        if batch_mark is not None:
            apply_batch(ledger_store, batch, {"high_water_mark": batch_mark, "batch_end": str(hi)})
        stmt_mark = stmt_store.meta().get("high_water_mark")
        ledger_head = ledger_store.meta().get("high_water_mark")
        if ledger_head is None:
            continue
        ledger = ledger_store.read()
        meta = {"high_water_mark": ledger_head, "layout": layout}
        clustering = ["company_id", "journal_date", "los_category"]
        if stmt_store.meta().get("layout") != layout:
            stmt_store.write_partitions(statement_lines(ledger, accounts).select(*STATEMENT_COLUMNS),
                                        journal_month_part(), meta=meta, cluster_by=clustering)
            continue
        if ledger_head <= stmt_mark:
            continue
        stamp = stamp_micros(F.col(STAMP))
        changed_ids = feed.where((stamp > F.lit(stmt_mark)) & (stamp <= F.lit(ledger_head))).select("id").distinct()
        fresh = statement_lines(ledger.join(changed_ids, "id", "left_semi"), accounts).select(*STATEMENT_COLUMNS)
        stmt_store.upsert(fresh, changed_ids, ["id"], journal_month_part(), meta=meta, cluster_by=clustering)
    return stmt_store.read().select(*STATEMENT_COLUMNS)


# Reference SQL (DuckDB dialect) for the current ledger and checks on it.
CURRENT_LINES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY """ + version_order_sql() + """) AS rn
  FROM ledger_lines
), lines AS (
  SELECT * FROM ranked WHERE rn = 1 AND coalesce(lower(_operation_type), '') <> 'd'
)
"""

LEDGER_DAILY_BALANCE_CHECK_SQL = CURRENT_LINES_SQL + """
SELECT company_id, journal_date, count(*) AS entry_count,
       sum(CASE WHEN net_value > 0 THEN net_value ELSE 0 END) AS total_debits,
       sum(CASE WHEN net_value < 0 THEN abs(net_value) ELSE 0 END) AS total_credits,
       abs(sum(net_value)) AS imbalance
FROM lines WHERE is_posted
GROUP BY company_id, journal_date HAVING abs(sum(net_value)) > 0.01
"""

COMPANY_ACCOUNT_LIST_SQL = CURRENT_LINES_SQL + """
SELECT company_id, main_account, sub_account,
       CAST(main_account AS VARCHAR) || ' / ' || CAST(sub_account AS VARCHAR) AS account_code,
       min(journal_date) AS first_journal_date, max(journal_date) AS last_journal_date
FROM lines GROUP BY 1, 2, 3
"""

LEDGER_PROFILE_SQL = """
SELECT 'company_id' AS column_name, company_id AS value, count(*) AS n_rows FROM ledger_lines GROUP BY 2
UNION ALL SELECT 'source_module', source_module, count(*) FROM ledger_lines GROUP BY 2
UNION ALL SELECT '_operation_type', _operation_type, count(*) FROM ledger_lines GROUP BY 2
UNION ALL SELECT 'is_posted', CAST(is_posted AS VARCHAR), count(*) FROM ledger_lines GROUP BY 2
"""

STATEMENT_LAYOUT_SQL = """
WITH f AS (
  SELECT *,
         last_value(CASE WHEN trim(line) <> '' THEN trim(line) END IGNORE NULLS) OVER w AS sec,
         last_value(report_header IGNORE NULLS) OVER w AS header
  FROM los_sheet WINDOW w AS (ORDER BY _line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), k AS (
  SELECT * FROM f WHERE NOT (coalesce(starts_with(trim(logic), 'TITLE ONLY'), false) AND account IS NULL)
), p AS (
  SELECT *, CASE WHEN upper(header) LIKE '%OIL%' THEN 'OIL' WHEN upper(header) LIKE '%GAS%' THEN 'GAS'
                 WHEN upper(header) LIKE '%NGL%' OR upper(header) LIKE '%LIQUID%' THEN 'NGL'
                 WHEN upper(header) LIKE '%BOE%' THEN 'BOE' ELSE 'OTHER' END AS product
  FROM k
)
SELECT _line, TRY_CAST(sec AS INTEGER) AS section_line, header AS report_header, trim(account) AS account_code,
       CASE WHEN trim(account) LIKE '%/%' THEN TRY_CAST(trim(split_part(trim(account), '/', 1)) AS INTEGER) END
         AS main_account,
       CASE WHEN trim(account) LIKE '%/%' THEN TRY_CAST(trim(split_part(trim(account), '/', 2)) AS INTEGER) END
         AS sub_account,
       name,
       coalesce(trim(logic) = 'SUBTRACT', false) AS is_subtract,
       coalesce(logic LIKE '%HIDDEN ROW%', false) AS is_hidden,
       coalesce(starts_with(trim(logic), 'CALC') OR starts_with(trim(logic), 'SUM'), false) AS is_calculated,
       product,
       CASE WHEN trim(value_type) = 'NET QTY AMT' THEN
              CASE product WHEN 'OIL' THEN 'BARRELS' WHEN 'GAS' THEN 'MCF' WHEN 'NGL' THEN 'GALLONS' END
            WHEN trim(value_type) = 'NET VALUE AMT' THEN 'DOLLARS' END AS unit_of_measure
FROM p
"""

STATEMENT_ACCOUNTS_SQL = CURRENT_LINES_SQL + """
, layout AS (
  SELECT _line, trim(account) AS acct, trim(logic) = 'SUBTRACT' AS is_subtract, trim(value_type) AS value_type,
         last_value(report_header IGNORE NULLS) OVER (
           ORDER BY _line ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS header
  FROM los_sheet
), accounts AS (
  SELECT * FROM (
    SELECT TRY_CAST(trim(split_part(acct, '/', 1)) AS INTEGER) AS main_account,
           TRY_CAST(trim(split_part(acct, '/', 2)) AS INTEGER) AS sub_account,
           coalesce(is_subtract, false) AS is_subtract, value_type,
           CASE WHEN upper(header) LIKE '%REVENUE%' THEN 'Revenue'
                WHEN upper(header) LIKE '%TAX%' THEN 'Production & Ad Valorem Taxes'
                WHEN upper(header) LIKE '%OPERATING EXPENSE%' THEN 'Lease Operating Expenses'
                ELSE 'Other' END AS los_category,
           row_number() OVER (PARTITION BY TRY_CAST(trim(split_part(acct, '/', 1)) AS INTEGER),
                                           TRY_CAST(trim(split_part(acct, '/', 2)) AS INTEGER) ORDER BY _line) AS rk
    FROM layout WHERE acct LIKE '%/%'
  ) WHERE rk = 1 AND main_account IS NOT NULL AND sub_account IS NOT NULL
)
"""

OPERATING_STATEMENT_SQL = STATEMENT_ACCOUNTS_SQL + """
SELECT id, company_id, well_id, journal_date, date_trunc('month', journal_date)::DATE AS journal_month,
       CAST(main_account AS VARCHAR) || ' / ' || CAST(sub_account AS VARCHAR) AS account_code, los_category,
       gross_value * CASE WHEN is_subtract THEN -1 ELSE 1 END AS los_gross_amount,
       net_value * CASE WHEN is_subtract THEN -1 ELSE 1 END AS los_net_amount,
       gross_volume * CASE WHEN is_subtract THEN -1 ELSE 1 END AS los_gross_volume
FROM lines JOIN accounts USING (main_account, sub_account) WHERE is_posted
"""

LEDGER_VALUE_VOLUME_ROWS_SQL = STATEMENT_ACCOUNTS_SQL + """
, posted AS (SELECT l.*, a.value_type FROM lines l JOIN accounts a USING (main_account, sub_account) WHERE l.is_posted)
SELECT id, 'value' AS row_type, company_id, journal_date,
       CAST(main_account AS VARCHAR) || ' / ' || CAST(sub_account AS VARCHAR) AS account_label, gross_value AS amount
FROM posted
UNION ALL
SELECT id, 'volume', company_id, journal_date,
       CAST(main_account AS VARCHAR) || ' / ' || CAST(sub_account AS VARCHAR) || '-Vol', gross_volume
FROM posted WHERE value_type = 'NET QTY AMT'
"""

LEDGER_PARTY_LINES_SQL = CURRENT_LINES_SQL + """
SELECT id,
       CASE WHEN entity_company_id IS NOT NULL THEN 'company' WHEN entity_owner_id IS NOT NULL THEN 'owner'
            WHEN entity_purchaser_id IS NOT NULL THEN 'purchaser' WHEN entity_vendor_id IS NOT NULL THEN 'vendor'
            END AS party_type,
       coalesce(entity_company_id, entity_owner_id, entity_purchaser_id, entity_vendor_id) AS party_id,
       CAST((entity_company_id IS NOT NULL)::INT + (entity_owner_id IS NOT NULL)::INT
            + (entity_purchaser_id IS NOT NULL)::INT + (entity_vendor_id IS NOT NULL)::INT AS INTEGER)
         AS party_key_count,
       CAST(main_account AS VARCHAR) || ' / ' || CAST(sub_account AS VARCHAR) AS account_code,
       date_trunc('month', journal_date)::DATE AS journal_month,
       date_trunc('month', accrual_date)::DATE AS accrual_month,
       date_trunc('month', cash_date)::DATE AS cash_month,
       CAST(year(journal_date) AS INTEGER) AS journal_year
FROM lines
"""

LEDGER_INCREMENTAL_MERGE_SQL = CURRENT_LINES_SQL + """
SELECT id, company_id, main_account, sub_account, voucher_id, well_id, journal_date, gross_value, net_value,
       is_posted, _flow_published_at
FROM lines
"""

LEDGER_MOST_REPEATED_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, id) AS INTEGER) AS rank_no, id, n_rows, distinct_stamps
FROM (SELECT id, count(*) AS n_rows, count(DISTINCT _flow_published_at) AS distinct_stamps FROM ledger_lines GROUP BY id)
ORDER BY n_rows DESC, id LIMIT 5
"""

LEDGER_DESCRIPTION_DEFAULTS_SQL = CURRENT_LINES_SQL + """
SELECT id,
       CASE WHEN description IS NULL OR trim(description) IN ('', '.') THEN 'No Description' ELSE description END
         AS description_clean,
       description IS NULL OR trim(description) IN ('', '.') AS is_defaulted
FROM lines
"""

OPERATING_STATEMENT_MONTHLY_SQL = STATEMENT_ACCOUNTS_SQL + """
, wcur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id
      ORDER BY updated_at DESC, CASE WHEN is_deleted THEN 1 ELSE 0 END DESC, eid ASC NULLS LAST) AS rw
    FROM well_sources WHERE source_system = 'accounting'
  ) WHERE rw = 1 AND NOT coalesce(is_deleted, false)
), acct AS (
  SELECT record_id AS well_id, right(trim(cost_center), 6) AS eid FROM wcur WHERE length(trim(cost_center)) >= 6
), stmt AS (
  SELECT l.well_id, date_trunc('month', l.journal_date)::DATE AS journal_month, a.los_category,
         l.gross_value * CASE WHEN a.is_subtract THEN -1 ELSE 1 END AS amt
  FROM lines l JOIN accounts a USING (main_account, sub_account) WHERE l.is_posted
)
SELECT eid, journal_month,
       sum(CASE WHEN los_category = 'Revenue' THEN amt ELSE 0 END) AS los_revenue,
       sum(CASE WHEN los_category = 'Lease Operating Expenses' THEN amt ELSE 0 END) AS los_loe,
       sum(CASE WHEN los_category = 'Production & Ad Valorem Taxes' THEN amt ELSE 0 END) AS los_taxes,
       sum(amt) AS los_net_income
FROM stmt JOIN acct USING (well_id) GROUP BY eid, journal_month
"""
