"""Column masking before publishing, by tag.

Tags: ``name`` keeps the first character, ``email`` keeps the first character of
the local part and the domain, ``number`` keeps the last four characters,
``date`` keeps only the year (first of January). All run as one ``select``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mask_name(c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.substring(c, 1, 1), F.repeat(F.lit("*"), F.greatest(F.length(c) - 1, F.lit(0)))))


def mask_email(c: Column) -> Column:
    """Text without an ``@`` is no address and is masked like a name."""
    return F.when(c.contains("@"), F.regexp_replace(c, r"(?s)^(.?)[^@]*(@.*)$", "$1***$2")).otherwise(mask_name(c))


def mask_number(c: Column) -> Column:
    n = F.length(c)
    return F.when(c.isNotNull(), F.concat(F.repeat(F.lit("#"), F.greatest(n - 4, F.lit(0))), F.substring(c, -4, 4)))


def mask_date(c: Column) -> Column:
    return F.trunc(c, "year")


MASKS = {"name": mask_name, "email": mask_email, "number": mask_number, "date": mask_date}


def mask_columns(df: DataFrame, policies: dict[str, str]) -> DataFrame:
    """Apply the mask of each tagged column; untagged columns pass through."""
    return df.select(*[
        MASKS[policies[c]](F.col(c)).alias(c) if c in policies else F.col(c) for c in df.columns
    ])
