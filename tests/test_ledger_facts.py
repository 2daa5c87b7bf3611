"""Finance facts on made-up lines: a deck that changes in mid-month, part payments, and
stored facts that follow their feeds."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from welldeck.plans import ledger_facts, payables
from welldeck.plans.distributions import deck_revisions, split_lines
from welldeck.sources.feeds import SCHEMAS, Feeds


def deck(spark, rows):
    """Revenue participants; each row is (id, well, product, effective, closed, revision, owner, interest)."""
    fields = SCHEMAS["deck_interests"].fieldNames()
    filled = []
    for who, well, product, effective, closed, revision, owner, interest in rows:
        values = dict(participant_id=who, deck_type=" Revenue", deck_set_id="s", is_main_set=True, deck_id="d", revision_id=revision,
                      revision_number=int(revision[-1]), effective_date=effective, close_date=closed, well_id=well, product_id=product,
                      company_id="101", owner_id=owner, interest_type_id=2, decimal_interest=interest, is_memo=False)
        filled.append(tuple(values[f] for f in fields))
    return spark.createDataFrame(filled, SCHEMAS["deck_interests"])


def test_owners_follow_the_deck_in_force(spark):
    day = lambda d: dt.date(2024, 3, d)
    decks = deck(spark, [
        ("p1", "w", None, day(1), None, "r1", "A", 0.6), ("p2", "w", None, day(1), None, "r1", "B", 0.4),
        ("p3", "w", None, day(15), day(20), "r2", "B", 1.0), ("p4", "w", "OIL", day(10), None, "r3", "C", 0.5),
        ("p5", "w", None, day(15), day(20), "r2", "D", None)])
    lines = spark.createDataFrame(
        [("a", "w", "GAS", day(14), "-0.05"), ("b", "w", "GAS", day(15), "10.00"), ("c", "w", "GAS", day(21), "10.00"), ("d", "w", "OIL", day(10), "0.03"),
         ("e", "w", "OIL", day(9), "1.0001"), ("f", None, "OIL", day(9), "2.00"), ("g", "other", None, day(9), "2.00")],
        "id string, well_id string, product_id string, accrual_date date, amount string").select("*", F.col("amount").cast("decimal(19,4)").alias("gross_value"))
    found = {}
    for r in split_lines(lines, deck_revisions(decks, "revenue")).collect():
        found.setdefault(r["id"], {})[r["owner_id"]] = r["owner_amount"]
    assert found == {
        "a": {"A": Decimal("-0.03"), "B": Decimal("-0.02")}, "b": {"B": Decimal(10)}, "c": {None: Decimal(10)},
        "d": {None: Decimal("0.02"), "C": Decimal("0.01")}, "e": {"A": Decimal("0.6001"), "B": Decimal("0.40")},
        "f": {None: Decimal(2)}, "g": {None: Decimal(2)}}


def test_part_payments_settle_the_oldest_bill_first(spark):
    names = SCHEMAS["ledger_lines"].fieldNames()
    rows = [("b1", 1, -100), ("b2", 2, -50), ("p1", 5, 30), ("p2", 9, 90), ("b3", 20, -10), ("x", 3, 0)]
    lines = spark.createDataFrame([tuple({"id": i, "company_id": "101", "entity_vendor_id": "v", "journal_date": dt.date(2024, 5, d), "is_posted": True,
                                          "gross_value": Decimal(v)}.get(n) for n in names) for i, d, v in rows], SCHEMAS["ledger_lines"])
    found = {r["invoice_id"]: r for r in payables.payment_activity(lines, dt.date(2024, 6, 5)).collect()}
    assert {i: (int(r["paid_amount"]), int(r["amount_remaining"]), r["payment_count"], r["days_to_first_payment"], r["days_to_pay"], r["is_overdue"])
            for i, r in found.items()} == {"b1": (100, 0, 2, 4, 8, False), "b2": (20, 30, 1, 7, None, True), "b3": (0, 10, 0, None, None, False)}


def test_facts_follow_new_lines_and_changed_lookups(spark, data_dir, tmp_path):
    feeds = Feeds(spark, f"{data_dir}/sf0.001")
    grown, full = str(tmp_path / "grown"), str(tmp_path / "full")
    tables = {n: getattr(feeds, n) for n in ["ledger_lines", "los_sheet", "well_sources", "deck_interests", "ar_invoices", "ar_details"]}
    early = {**tables, "ledger_lines": tables["ledger_lines"].where("_flow_published_at < '2022-06-01'"),
             "well_sources": tables["well_sources"].withColumn("cost_center", F.concat(F.lit("101-"), F.substring("record_id", 1, 6))),
             "deck_interests": tables["deck_interests"].where("revision_number = 1")}
    def totals(folder, given):
        for name, rows in given.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return {r["fact_name"]: tuple(r)[1:] for r in ledger_facts.finance_build(spark, folder).collect()}

    first = totals(grown, early)
    last = totals(grown, tables)
    assert first != last and last == totals(full, tables)
    assert last == {r["fact_name"]: tuple(r)[1:] for r in ledger_facts.finance_build(spark, grown).collect()}
    for job in (ledger_facts.enriched_ledger, ledger_facts.revenue_distribution, ledger_facts.jib_billing):
        kept, built = job(spark, grown), job(spark, full)
        assert kept.exceptAll(built).isEmpty() and built.exceptAll(kept).isEmpty()


def test_a_repeated_key_is_not_published(spark):
    with pytest.raises(ledger_facts.RepeatedKeyError):
        ledger_facts._checked(spark.createDataFrame([(1,), (1,)], "id long"), ["id"], "made up")
