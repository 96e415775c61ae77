"""Default run times for the standalone jobs, fixed so that results are reproducible."""

from datetime import date, datetime

RUN_TIME = datetime(2024, 8, 1, 8)
RUN_DATE = RUN_TIME.date()

EARLIER_RUN_DATE = date(2024, 2, 1)
"""Date of the first run in jobs that load twice. That run reads only rows loaded before this date."""

TRAINING_CUTOFF = date(2024, 1, 1)
"""Customer models train on sales before this date; later sales are held out for evaluation."""

FORECAST_START = date(2024, 6, 1)
