"""Column expressions used across the jobs; all are built-in Spark functions."""

from sluice.functions.dates import days_between, iso_date_text, strict_date
from sluice.functions.text import (before_first, flag, is_blank, strip_spaces,
                                   strip_spaces_tabs, text_part)

__all__ = [
    "before_first", "days_between", "flag", "is_blank", "iso_date_text",
    "strict_date", "strip_spaces", "strip_spaces_tabs", "text_part",
]
