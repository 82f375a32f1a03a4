"""Column expressions shared by the analyses (all JVM-side built-ins)."""

from cadenza.functions.dates import calendar_days, complete_hours, complete_months, month_start
from cadenza.functions.money import MONEY_SUM, line_amount, money, rounded_ratio

__all__ = [
    "MONEY_SUM", "calendar_days", "complete_hours", "complete_months", "line_amount",
    "money", "month_start", "rounded_ratio",
]
