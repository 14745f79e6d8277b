"""Column-level helpers; see ``columns`` and ``scalars``."""

from stellate.functions.columns import (
    drop_columns,
    lowercase_columns,
    rename_by_position,
    require_columns,
    select_columns,
    union_by_name,
)
from stellate.functions.scalars import (
    MONTH_NAMES,
    cast_columns,
    exact_decimal,
    fill_null,
    lowercase_values,
    map_values,
    month_number,
    replace_whole,
    round_half_even,
    mean_of_sum,
    strict_cast,
    strict_int,
    truncate_to_int,
)

__all__ = [
    "MONTH_NAMES", "cast_columns", "drop_columns", "exact_decimal", "fill_null", "lowercase_columns",
    "lowercase_values", "map_values", "month_number", "rename_by_position", "replace_whole",
    "require_columns", "round_half_even", "mean_of_sum", "select_columns", "strict_cast", "strict_int",
    "truncate_to_int", "union_by_name",
]
