"""Column expressions shared by the operators (all JVM-side)."""

from sunscore.functions.expressions import (
    finite,
    in_window,
    is_finite_value,
    nan_safe_double,
)

__all__ = [
    "finite",
    "in_window",
    "is_finite_value",
    "nan_safe_double",
]
