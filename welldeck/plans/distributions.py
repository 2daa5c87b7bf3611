"""Splits ledger lines among the owners that the ownership deck in force names.

A deck revision holds from its effective date until the next revision for the same well
and product takes effect, or until it is closed. Lines ask for it once per well, product
and day, so a well with a large share of all lines costs no more than its days. One pass
over a well's days and revisions in order answers them; no line is compared with all
revisions of its well.

Amounts are split in whole cents by largest remainder, so the parts of a line always add
up to it. What a deck leaves unassigned stays as a part without an owner.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from welldeck.operators.dedup import best_record, is_true
from welldeck.operators.joins import spread_null_key
from welldeck.plans.finance import interest_label, participants

#: Interests are fractions with eight decimals.
WHOLE = 100_000_000
#: A deck whose interests miss the whole by less than this is taken as complete.
TOLERANCE = 100


def deck_revisions(decks: DataFrame, deck_type: str, interest_types: list[int] | None = None) -> DataFrame:
    """One row per well, product (null for all) and effective date of the main decks: the
    revision that counts, its last day and its owners' shares. Memo entries and
    interests that are null or zero have no share."""
    share = F.round(F.col("decimal_interest") * WHOLE).cast("long")
    rows = participants(decks).where(
        (F.col("deck_type") == deck_type) & is_true(F.col("is_main_set")) & ~is_true(F.col("is_memo")) & (share > 0))
    if interest_types:
        rows = rows.where(F.col("interest_type_id").isin(interest_types))
    whole = rows.groupBy("well_id", "product_id", "effective_date", "revision_number", "revision_id").agg(
        F.when(F.count_if(F.col("close_date").isNull()) == 0, F.max("close_date")).alias("close_date"),
        F.collect_list(F.struct("participant_id", "owner_id", "interest_type_id", share.alias("share"))).alias("owners"))
    one = best_record(whole, ["well_id", "product_id", "effective_date"], [F.col("revision_number").desc(), F.col("revision_id").desc()])
    following = F.lead("effective_date").over(Window.partitionBy("well_id", "product_id").orderBy("effective_date"))
    return one.withColumn("last_day", F.least(F.date_sub(following, 1), F.col("close_date"))).drop("close_date")


def revision_in_force(days: DataFrame, revisions: DataFrame) -> DataFrame:
    """``days(well_id, product_id, day)``, distinct, with the ``revision`` in force (its id,
    product, effective and last day): that of the product if it has one, else that of all
    products; no row where there is none."""
    revision = F.struct("revision_id", "product_id", "effective_date", "last_day")
    began = revisions.select("well_id", F.col("effective_date").alias("day"), F.lit(None).cast("string").alias("product_id"),
                             F.col("product_id").alias("of_product"), revision.alias("revision"))
    asked = days.select("well_id", "day", "product_id", F.explode(F.array_distinct(F.array("product_id", F.lit(None)))).alias("of_product"),
                        F.lit(None).cast(began.schema["revision"].dataType).alias("revision"))
    in_order = Window.partitionBy("well_id", "of_product").orderBy("day", F.col("revision").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    met = asked.unionAll(began).withColumn("latest", F.last("revision", ignorenulls=True).over(in_order)).where(
        F.col("revision").isNull() & F.col("latest").isNotNull() & (F.coalesce("latest.last_day", "day") >= F.col("day")))
    own = F.max(F.when(F.col("of_product").isNotNull(), F.col("latest")))
    return met.groupBy("well_id", "product_id", "day").agg(F.coalesce(own, F.max("latest")).alias("revision"))


def split_amounts(lines: DataFrame, amount: str, owners: str) -> DataFrame:
    """``lines`` with a column ``parts``: the ``owners`` with the ``amount`` of each, in
    proportion to ``share``. Cents left over by rounding down go to those who lost most by
    it, ties to the smaller participant id; a fraction of a cent in ``amount`` itself goes
    to the first of them. Without owners the whole amount is a part of its own."""
    def nobody(share: Column) -> Column:
        return F.array(F.struct(F.lit(None).cast("string").alias("participant_id"), F.lit(None).cast("string").alias("owner_id"),
                                F.lit(None).cast("int").alias("interest_type_id"), share.cast("long").alias("share")))

    def dollars(cents: Column) -> Column:
        return cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))

    assigned = F.coalesce(F.aggregate(owners, F.lit(0).cast("long"), lambda total, o: total + o["share"]), F.lit(0))
    counted = lines.select("*", assigned.alias("__assigned"), F.floor(F.abs(amount) * 100).cast("long").alias("__cents"))
    rest = WHOLE - F.col("__assigned")
    shared = counted.select("*", F.when(rest > TOLERANCE, F.concat(F.coalesce(owners, F.array().cast(lines.schema[owners].dataType)), nobody(rest)))
                            .otherwise(F.col(owners)).alias("__every"),
                            F.when(rest > TOLERANCE, WHOLE).otherwise(F.col("__assigned")).cast("long").alias("__whole"))
    # Cents times share can be too large for a long. So the whole multiples of ``__whole`` in the cents are split apart from the rest.
    divided = shared.select("*", F.call_function("div", "__cents", "__whole").alias("__times"), (F.col("__cents") % F.col("__whole")).alias("__over"),
                            (F.abs(amount) - dollars(F.col("__cents"))).alias("__fraction"))

    def rounded_down(o: Column) -> Column:
        exact, whole = F.col("__over") * o["share"], F.col("__whole")
        return F.struct((-(exact % whole)).alias("lost"), *[o[c].alias(c) for c in ("participant_id", "owner_id", "interest_type_id", "share")],
                        (F.col("__times") * o["share"] + F.call_function("div", exact, whole)).alias("cents"))

    def part(o: Column, place: Column) -> Column:
        value = dollars(o["cents"] + F.when(place < F.col("__left"), 1).otherwise(0)) + F.when(place == 0, F.col("__fraction")).otherwise(0)
        return o.withField("amount", F.when(F.col(amount) < 0, -value).otherwise(value).cast("decimal(19,4)"))

    # Each step is a column of its own, so that it is worked out once a line and not once an owner.
    ranked = divided.select("*", F.array_sort(F.transform("__every", rounded_down)).alias("__ranked"))
    left = F.col("__cents") - F.aggregate("__ranked", F.lit(0).cast("long"), lambda total, o: total + o["cents"])
    return ranked.select("*", left.alias("__left")).select(*lines.columns, F.transform("__ranked", part).alias("parts"))


def split_lines(lines: DataFrame, revisions: DataFrame, *, day: str = "accrual_date") -> DataFrame:
    """``lines`` with ``id``, ``well_id``, ``product_id``, ``gross_value`` and a day: one row
    per line and owner, with the owner's interest and ``owner_amount``."""
    asked = lines.where(F.col("well_id").isNotNull()).select("well_id", "product_id", F.col(day).alias("day")).distinct()
    decks = revisions.select(F.col("well_id").alias("__of_well"), F.struct("revision_id", "product_id", "effective_date", "last_day").alias(
        "__revision"), "owners")
    force = revision_in_force(asked, revisions)
    found = force.join(decks, (F.col("well_id") == F.col("__of_well")) & F.col("revision").eqNullSafe(F.col("__revision"))).select(
        F.col("well_id").alias("__well"), F.col("product_id").alias("__product"), F.col("day").alias("__day"), "revision.revision_id", "owners")
    keyed = lines.withColumn("__line_well", spread_null_key(F.col("well_id"), F.col("id")))
    joined = keyed.join(found, (F.col("__line_well") == F.col("__well")) & F.col("product_id").eqNullSafe(F.col("__product"))
                        & (F.col(day) == F.col("__day")), "left")
    # Every line has a part. The outer form keeps Spark from testing that first, which would work out all parts many times over.
    parts = split_amounts(joined.select(*lines.columns, "revision_id", "owners"), "gross_value", "owners").select(
        *lines.columns, "revision_id", F.explode_outer("parts").alias("part"))
    return parts.select(
        *lines.columns, "revision_id", "part.participant_id", "part.owner_id",
        interest_label(F.col("part.interest_type_id")).alias("interest_type"),
        (F.col("part.share") / WHOLE).alias("decimal_interest"), F.col("part.amount").alias("owner_amount"))
