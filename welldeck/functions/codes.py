"""Integer code decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_code(code: Column, labels: dict[int, str], unknown_prefix: str | None = "UNKNOWN_") -> Column:
    """Label of an integer code; other codes give ``<prefix><code>`` (or null
    without a prefix)."""
    flat = []
    for k, v in labels.items():
        flat += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*flat), code)
    if unknown_prefix is None:
        return found
    return F.coalesce(found, F.concat(F.lit(unknown_prefix), code.cast("string")))


def typed_key(label: Column, code: Column) -> Column:
    """Typed object key ``<LABEL>_<code>``."""
    return F.concat(label, F.lit("_"), code.cast("string"))
