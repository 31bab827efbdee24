"""Column expressions for a posting's annual pay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual pay outside this range is an hourly rate or a typo, and would distort a model.
PLAUSIBLE_PAY_RANGE = (10_000, 1_000_000)


def salary_midpoint() -> Column:
    """Return the midpoint of the salary range, or null if the range is missing, non-positive or inverted."""
    low = F.col("salary_min")
    high = F.col("salary_max")
    return F.when(
        (low > 0) & (low <= high), (low.cast("double") + high.cast("double")) / 2
    )


def plausible_salary_midpoint() -> Column:
    """Return :func:`salary_midpoint` if it is within ``PLAUSIBLE_PAY_RANGE``, otherwise null."""
    pay = salary_midpoint()
    return F.when(pay.between(*PLAUSIBLE_PAY_RANGE), pay)
