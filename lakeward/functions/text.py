"""Column expressions for names, paths and month spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON and Java regular-expression white space at either end of a value.
_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """``c`` without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_year_month(raw: Column) -> Column:
    """Canonical ``YYYY-MM`` of a month spelled ``YYYY-MM``, ``YYYY-M`` or ``YYYYMM``.

    Surrounding white space is ignored; anything else, an empty value or a month outside
    1-12 gives null.
    """
    s = strip_space(raw)
    dashed = s.rlike(r"^[0-9]{4}-[0-9]{1,2}$")
    compact = s.rlike(r"^[0-9]{6}$")
    year = F.when(dashed | compact, F.substring(s, 1, 4))
    month_text = (
        F.when(dashed, F.regexp_extract(s, r"^[0-9]{4}-([0-9]{1,2})$", 1))
        .when(compact, F.substring(s, 5, 2))
    )
    month = month_text.cast("int")
    ok = month.between(1, 12)
    return F.when(ok, F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0")))


def folder_of(key: Column) -> Column:
    """Folder of an object key: the text before its last ``/``, or ``''`` without one."""
    return F.when(key.contains("/"), F.regexp_extract(key, r"(?s)^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def name_of(key: Column) -> Column:
    """File name of an object key: the text after its last ``/``."""
    return F.regexp_extract(key, r"(?s)([^/]*)$", 1)


def is_hidden(name: Column) -> Column:
    return name.startswith("_") | name.startswith(".")


def is_json_named(name: Column) -> Column:
    """Names that make their folder a JSON folder: containing ``json``, case-sensitively."""
    return name.contains("json")


def is_json_file(name: Column) -> Column:
    """Names read by a folder conversion: ending ``.json`` and not hidden."""
    return name.endswith(".json") & ~is_hidden(name)
