"""Column expressions: strict parsers, the seed-55 bitmap hash, report text."""
from tidemark.functions.parsing import (
    access_log_time,
    csv_field,
    strict_int,
    strict_long,
    token,
    tokens,
)
from tidemark.functions.reports import RULE, ranking_line, window_time_text

__all__ = [
    "RULE",
    "access_log_time",
    "csv_field",
    "ranking_line",
    "strict_int",
    "strict_long",
    "token",
    "tokens",
    "window_time_text",
]
