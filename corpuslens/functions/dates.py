"""Date parsing for publication days and event days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpuslens.functions.text import strip_quotes

# day.month.year: one or two digits, a dot, one or two digits, a dot, four digits.
DAY_MONTH_YEAR = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
# An ISO calendar day, yyyy-mm-dd.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day_month_year(col: Column | str) -> Column:
    """Parse ``d.M.yyyy`` after removing quotes; NULL for any other form or an
    impossible calendar day such as 30.02.2024."""
    s = strip_quotes(col)
    return F.when(s.rlike(DAY_MONTH_YEAR), F.try_to_date(s, "d.M.yyyy"))


def parse_iso_date(col: Column | str, strict: bool = True, what: str = "date") -> Column:
    """Parse ``yyyy-mm-dd``.

    With ``strict``, a value that is not a real day of that form makes the
    query fail when it is evaluated (``raise_error``), instead of giving NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.when(c.rlike(ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))
    if not strict:
        return parsed
    message = F.concat(F.lit(f"invalid {what} (expected yyyy-mm-dd): "), F.coalesce(c, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed).cast("date")
