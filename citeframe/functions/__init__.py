"""Column-to-Column helpers.  All are built-in Spark expressions, so they run in
the JVM inside whole-stage code generation; none is a Python UDF."""

from citeframe.functions.arrays import (
    array_size, composite_id, flatten_field, join_values, lookup, str_cat, strip_markup,
    strip_ws, to_ascii,
)

__all__ = [
    "array_size", "composite_id", "flatten_field",
    "join_values", "lookup",
     "str_cat", "strip_markup", "strip_ws", "to_ascii",
]
