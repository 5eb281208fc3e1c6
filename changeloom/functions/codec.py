"""Message key and body bytes to text and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column | str) -> Column:
    """Bytes decoded as UTF-8; each invalid sequence becomes U+FFFD, null stays null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.make_valid_utf8(c.cast("string"))


def utf8_bytes(value: Column | str) -> Column:
    """A value's text as UTF-8 bytes; null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string").cast("binary")


def empty_if_null_bytes(raw: Column | str) -> Column:
    """Bytes, with null replaced by empty bytes."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(c, F.lit(b"").cast("binary"))
