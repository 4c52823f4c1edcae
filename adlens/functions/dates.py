"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first export dates: 1-2 digit day, 1-2 digit month, 4-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def parse_day_first(c: Column | str) -> Column:
    """Parse ``d-m-yyyy`` text (padded or not) to a date.

    Any other text (ISO order, impossible days such as ``31-02-2025``, junk, surrounding
    spaces) or null gives null, so the row is kept with an unknown date.
    """
    c = F.col(c) if isinstance(c, str) else c
    # Parsing by a pattern takes far longer than casting text in ISO order.
    day, month, year = (F.substring_index(F.substring_index(c, "-", i), "-", -1) for i in (1, 2, 3))
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.concat_ws("-", year, month, day).try_cast("date"))
