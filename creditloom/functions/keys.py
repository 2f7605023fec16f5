"""Column expressions for names, keys and factor codes.

Every helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and folds into whatever plan uses it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as Python's str.strip() sees it: ASCII space and
# controls, the information separators 0x1C-0x1F, NEL and Unicode separators.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Width that firm ids are zero-padded to.
PID_WIDTH = 6


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim white space (tabs and Unicode spaces too) from both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    t = strip_ws(c)
    return F.when(F.length(t) > 0, t)


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after trimming."""
    return F.coalesce(F.length(strip_ws(c)) == 0, F.lit(True))


def instrument_key(issuer: str | Column = "counterpartyName",
                   instrument: str | Column = "instrumentName") -> Column:
    """The dotted ``issuer.instrument`` key; null when either part is null."""
    return F.concat(_col(issuer), F.lit("."), _col(instrument))


def normalise_pid(c: str | Column) -> Column:
    """Firm id as the factor model spells it: every ``PID_`` removed, then
    left-padded with zeros to six characters when shorter. Longer ids are kept
    whole (``lpad`` alone would truncate them)."""
    s = F.regexp_replace(_col(c), "PID_", "")
    return F.when(F.length(s) < PID_WIDTH, F.lpad(s, PID_WIDTH, "0")).otherwise(s)


def numbered_code(prefix: str, k: int | Column) -> Column:
    """Factor code such as ``N07`` or ``C03`` from a family prefix and a number."""
    if isinstance(k, int):
        return F.lit(f"{prefix}{k:02d}")
    return F.concat(F.lit(prefix), F.lpad(k.cast("string"), 2, "0"))


def parent_of(name: str | Column) -> Column:
    """Text before the first dot of a dotted name."""
    return F.substring_index(_col(name), ".", 1)


def local_id_of(name: str | Column) -> Column:
    """Text after the last dot of a dotted name."""
    return F.substring_index(_col(name), ".", -1)
