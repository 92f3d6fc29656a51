"""Text hygiene: UPCs, typed sheet values and three-valued flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A UPC as the source sends it: 1 to 12 ASCII digits and nothing else.
UPC_PATTERN = r"\A[0-9]{1,12}\z"
ALL_DIGITS_PATTERN = r"\A[0-9]+\z"

#: Sheet spellings of true and false.
SHEET_TRUE = ("TRUE", "true", "1")
SHEET_FALSE = ("FALSE", "false", "0")


def clean_upc(col: Column) -> Column:
    """The 12-digit zero-padded UPC, or null when the text is not 1-12 ASCII digits."""
    return F.when(col.rlike(UPC_PATTERN), F.lpad(col, 12, "0"))


def all_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits (null stays null)."""
    return col.rlike(ALL_DIGITS_PATTERN)


def blank_to_null(col: Column) -> Column:
    """Null for text that is empty or only spaces."""
    return F.when(F.trim(col) != "", col)


def sheet_flag(col: Column) -> Column:
    """A typed sheet flag: the true and false spellings, anything else null."""
    return (F.when(col.isin(*SHEET_TRUE), F.lit(True))
            .when(col.isin(*SHEET_FALSE), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def sheet_int(col: Column) -> Column:
    """A typed sheet integer: blank or non-integer text gives null."""
    text = F.trim(col)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


#: Typed date forms: the text pattern that selects a form, and its parse format.
DATE_FORMS = {
    "MM/dd/yyyy": (r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    "M/d/yyyy": (r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    "M/d/yy": (r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z", "M/d/yy"),
    "yyyy-MM-dd": (r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
}


def sheet_date(col: Column, forms=("MM/dd/yyyy", "yyyy-MM-dd", "M/d/yy")) -> Column:
    """A typed sheet date in one of ``forms``; blank, impossible or other text gives null.

    The text's shape picks the form first, so a two-digit year is never read
    as year 25 by a four-digit pattern.
    """
    text = F.trim(col)
    branches = []
    for form in forms:
        pattern, fmt = DATE_FORMS[form]
        branches.append(F.when(text.rlike(pattern), F.try_to_date(text, fmt)))
    return F.coalesce(*branches)


def stock_flag(col: Column) -> Column:
    """Source stock text as a three-valued flag: 'available' true, 'not available'
    false, anything else null.  No trimming: 'AVAILABLE ' is null."""
    low = F.lower(col)
    return (F.when(low == "available", F.lit(True))
            .when(low == "not available", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def in_stock_strict(col: Column) -> Column:
    """Item-selection stock: true only for 'available' in any case, else false; null stays null."""
    return F.lower(col) == "available"


def text_bool(col: Column) -> Column:
    """'true'/'false' in any case as a flag; anything else null."""
    low = F.lower(col)
    return (F.when(low == "true", F.lit(True))
            .when(low == "false", F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))
