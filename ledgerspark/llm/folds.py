"""Which documents are kept from learning, to measure models on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(remainder: int, of: int) -> Column:
    """Whether the CRC-32 of doc_id, written as text, leaves ``remainder`` when divided; true for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(True))
