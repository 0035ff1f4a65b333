"""Text predicates shared by validation and the quality checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, which is what a "strip all white space"
# rule means (Java's \s alone would leave tabs' Unicode cousins and NBSP behind).
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# After trimming white space and lower-casing, these texts mean "no value".
BLANK_TEXT = rf"(?i)^{_WS}*(none|null)?{_WS}*$"


def is_blank(c: Column) -> Column:
    """NULL, or text that trims and lower-cases to '', 'none' or 'null'."""
    return c.isNull() | F.coalesce(c.cast("string").rlike(BLANK_TEXT), F.lit(False))


def is_blank_text(c: Column) -> Column:
    return c.isNull() | c.rlike(BLANK_TEXT)
