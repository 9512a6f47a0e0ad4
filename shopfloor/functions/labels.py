"""Cleaning of free-text labels such as categories and payment methods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case; empty or null becomes null.

    `lower` follows Unicode case rules. Trimming removes any Unicode white
    space at either end, not only the ASCII blank.
    """
    trimmed = F.regexp_replace(_col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.nullif(F.lower(trimmed), F.lit(""))
