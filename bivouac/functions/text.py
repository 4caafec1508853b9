"""Text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(columns: Sequence[str], sep: str = "|", null: str = "NULL") -> Column:
    """A composite key as one string: parts in order, joined by ``sep``, NULL parts as ``null``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null)) for c in columns])
