"""Join shapes that are more than a single ``DataFrame.join`` call."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_by_type(facts: DataFrame, type_col: str, id_col: str, dims: dict[str, DataFrame],
                 dim_id: str = "id") -> DataFrame:
    """Attach the dimension chosen by a discriminator column (for example a run
    ticket pointing at a tank or a meter).

    The dimensions are unioned once into a tagged table keyed by (type, id), so
    the facts are joined a single time instead of once per dimension, and a fact
    can never pick up attributes from the wrong kind of object.
    """
    tagged = None
    for kind, dim in dims.items():
        part = dim.withColumnRenamed(dim_id, "__dim_id").withColumn("__dim_type", F.lit(kind))
        tagged = part if tagged is None else tagged.unionByName(part, allowMissingColumns=True)
    joined = facts.join(
        tagged,
        (facts[type_col] == tagged["__dim_type"]) & (facts[id_col] == tagged["__dim_id"]),
        "left",
    )
    return joined.drop("__dim_type", "__dim_id")


def spread_null_key(key: Column, salt: Column) -> Column:
    """Join key for a left join on a nullable column.

    A null key can never match, but hashing puts every null in one shuffle
    partition; replacing it with a unique value that no real key can equal (it
    starts with a NUL character) spreads those rows evenly, with no second pass
    over the input.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), salt.cast("string")))
