"""Tab-separated field handling with the JVM's ``String.split`` rules.

``"a\\tb\\t".split("\\t")`` on the JVM drops trailing empty fields, while
Spark's ``split`` keeps them.  Stripping trailing tabs first gives the same
fields for every line, so all dialects split through :func:`tab_fields`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def strip_trailing_tabs(value: Column | str) -> Column:
    """The line without its trailing tab characters."""
    return F.rtrim(F.col(value) if isinstance(value, str) else value, F.lit(TAB))


def tab_fields(value: Column | str) -> Column:
    """Tab-separated fields of a line, trailing empty fields dropped.

    Leading and inner empty fields stay, so ``"\\tb"`` has the fields
    ``["", "b"]`` and ``"a\\t\\tb"`` has three.
    """
    return F.split(strip_trailing_tabs(value), TAB, -1)


def field_count(value: Column | str) -> Column:
    """Number of fields the JVM split yields.

    ``"a"`` and ``"a\\t"`` have 1, ``"a\\t\\tb"`` has 3, an empty line 1 and a
    line made only of tabs 0.
    """
    col = F.col(value) if isinstance(value, str) else value
    stripped = strip_trailing_tabs(col)
    only_tabs = (F.length(col) > 0) & (F.length(stripped) == 0)
    return F.when(only_tabs, F.lit(0)).otherwise(F.size(F.split(stripped, TAB, -1))).cast("int")
