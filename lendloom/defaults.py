"""Default reporting dates. Jobs take dates as parameters and only use the system clock when explicitly asked to."""

from datetime import date

from lendloom.functions.dates import month_end

# Latest date loaded into the warehouse.
AS_OF_DATE = date(2025, 11, 10)

# Month-end snapshot date for point-in-time customer and deposit reviews.
REVIEW_DATE = date(2025, 8, 31)

# Start date of the offer, campaign and take-up reports.
REPORTING_START = date(2025, 1, 1)

# Snapshot dates for model features: the month-end before each offer month.
FEATURE_MONTHS = tuple(month_end(date(2024, 12, 1), offset) for offset in range(11))
