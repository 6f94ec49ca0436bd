"""Column expressions shared by the operators: parsing, typing and keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from cartwheel.functions.text import (
    calendar_date,
    finite,
    is_integer_text,
    is_number_text,
    money,
    partition_key,
    stamp,
    strict_calendar_date,
    strip_fraction,
    strip_ws,
)
