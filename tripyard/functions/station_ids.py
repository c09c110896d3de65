"""Station ID normalization.

One pass, in this order: strip leading and trailing white space (Unicode
spaces, tabs and the other characters Python's ``str.strip`` removes), remove
trailing underscores, remove a trailing ``.`` followed only by zeros, and turn
``nan``, ``None`` and the empty string into null. A null stays null.

A pass is not idempotent: ``12_.0`` becomes ``12_`` and only a second pass
gives ``12``. The cleaning steps apply it at fixed points, so callers choose
how many passes a value gets.
"""

from pyspark.sql import Column, functions as F

# White space as Python's str.strip sees it: ASCII space and controls, the
# separators U+001C..U+001F, NEL, and every Unicode space separator.
WHITE_SPACE_CLASS = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"
_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# One pass as a single pattern: leading white space, or, at the end, an optional
# '.' followed by zeros, then underscores, then white space. Removing these is
# the same as stripping, then removing trailing underscores, then a trailing
# '.0...': white space can only be trailing after the underscores are gone.
_PASS_PATTERN = rf"^{WHITE_SPACE_CLASS}+|(?:\.0+)?_*{WHITE_SPACE_CLASS}*$"

# Text values that stand for a missing station ID after stripping.
MISSING_ID_TOKENS = ["nan", "None", ""]


def normalize_station_id(col, passes: int = 1) -> Column:
    """Return ``col`` normalized ``passes`` times (see module docstring)."""
    out = F.col(col) if isinstance(col, str) else col
    for _ in range(passes):
        cleaned = F.regexp_replace(out.cast("string"), _PASS_PATTERN, "")
        out = F.when(~cleaned.isin(MISSING_ID_TOKENS), cleaned)
    return out


def normalize_station_id_sql(expr: str) -> str:
    """The same single pass as a DuckDB SQL expression over ``expr``."""
    strip = r"[\s\x0B\x1C-\x1F\x85\pZ]"
    inner = (
        "regexp_replace(regexp_replace(regexp_replace("
        f"CAST({expr} AS VARCHAR), '^{strip}+|{strip}+$', '', 'g'), "
        r"'_+$', ''), '\.0+$', '')"
    )
    return f"(CASE WHEN {inner} IN ('nan', 'None', '') THEN NULL ELSE {inner} END)"
