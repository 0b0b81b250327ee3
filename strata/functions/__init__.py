"""Column-expression builders. Everything here returns a native Spark ``Column`` (no Python UDFs),
so the expressions stay inside whole-stage code generation."""

from strata.functions.columns import (
    code_list,
    code_list_array,
    good_id,
    is_blank,
    non_empty,
    passes,
    recode,
    strict_date,
    weighted_presence,
)

__all__ = [
    "code_list",
    "code_list_array",
    "good_id",
    "is_blank",
    "non_empty",
    "passes",
    "recode",
    "strict_date",
    "weighted_presence",
]
