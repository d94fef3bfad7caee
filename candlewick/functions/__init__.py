"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from candlewick.functions.columns import (
    add_trading_days,
    epoch_micros_ntz,
    finite_or_null,
    is_finite,
    normalize_ticker,
    pct_of,
)
