"""Letter case and names for expressions over text columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def small_letters(text: Column) -> Column:
    """The text with A-Z as a-z and all other letters as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that it refers to many times, for instance once for each
    element of an array."""
    return F.transform(F.array(value), use)[0]
