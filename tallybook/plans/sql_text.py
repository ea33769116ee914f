"""Small SQL text helpers for the DuckDB reference queries.

The reference queries state each result independently of the Spark code. They
round with integer arithmetic so that both engines agree to the last digit.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int, out: str) -> str:
    """SQL for round(num / den, scale) half away from zero, NULL when den is 0."""
    units = f"CAST(abs({num}) * {10 ** scale} AS HUGEINT)"
    step = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CASE WHEN ({den}) > 0 THEN sign({num}) * ((2 * {units} + ({den})) // (2 * ({den}))) "
            f"END * {step} AS {out})")


def percent(part: str, total: str) -> str:
    """SQL for 100 * part / total rounded half up to 2 places, as a double."""
    return (f"CASE WHEN ({total}) > 0 THEN CAST((20000 * ({part}) + ({total})) // (2 * ({total})) "
            f"AS DOUBLE) / 100 END")
