"""Column expressions: month grammars, number parsing and display formats."""

from sellscope.functions.months import (
    MISSING_TOKENS,
    PT_MONTH_LABELS,
    PT_MONTH_PREFIXES,
    SELL_OUT_DATE_FORMATS,
    is_missing_text,
    is_sell_in_month,
    month_key,
    month_label,
    month_start,
    parse_sell_in_month,
    parse_sell_out_date,
)
from sellscope.functions.numbers import (
    AMOUNT_TYPE,
    dot_decimal,
    is_blank_measure,
    is_dot_decimal,
    round_half_even,
    safe_ratio,
    stripped_decimal,
    truncated_count,
)
from sellscope.functions.text import normalize_header_name, trim_unicode

__all__ = [
    "AMOUNT_TYPE",
    "MISSING_TOKENS",
    "PT_MONTH_LABELS",
    "PT_MONTH_PREFIXES",
    "SELL_OUT_DATE_FORMATS",
    "dot_decimal",
    "is_blank_measure",
    "is_dot_decimal",
    "is_missing_text",
    "is_sell_in_month",
    "month_key",
    "month_label",
    "month_start",
    "normalize_header_name",
    "parse_sell_in_month",
    "parse_sell_out_date",
    "round_half_even",
    "safe_ratio",
    "stripped_decimal",
    "trim_unicode",
    "truncated_count",
]
