"""Column expressions over texts that the native operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. A text of plain ASCII takes the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def fingerprint(*columns: str) -> list[Column]:
    """Two 64-bit hashes that together name a row by its content; nulls count as values."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    trimmed = F.trim(text, F.lit(WHITE_SPACE))
    spaces = "[" + "".join(f"\\x{ord(c):02x}" for c in WHITE_SPACE) + "]+"
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, spaces, -1))
