"""Business rules and default job parameters.

Jobs take an explicit date instead of reading the wall clock, so every run is reproducible.
"""

from calendar import monthrange
from datetime import date
from decimal import Decimal
from typing import NamedTuple


class DateRange(NamedTuple):
    """A date range, inclusive of both ends."""

    first_day: date
    last_day: date

    def month_ends(self) -> tuple[date, ...]:
        """Return the month-end dates in the range."""
        first, last = map(date.toordinal, self)
        days = map(date.fromordinal, range(first, last + 1))
        return tuple(
            day for day in days if day.day == monthrange(day.year, day.month)[1]
        )


class BusinessRules(NamedTuple):
    """The daily late fee and the minimum lifetime rental count for each loyalty segment."""

    daily_fee: Decimal = Decimal("1.00")
    regular_from: int = 4
    loyal_from: int = 10


AS_OF = date(2007, 1, 15)
CALENDAR = DateRange(date(2004, 1, 1), date(2006, 12, 31))
REPORT_YEAR = 2005
# Dates of the first and last monthly loads covered by a rebuilt customer history.
MONTHLY_LOADS = DateRange(date(2004, 2, 1), date(2007, 1, 1))
RULES = BusinessRules()
