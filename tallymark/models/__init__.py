"""Modelling jobs for detections. Predictive models train only on data before a cutoff date."""

from datetime import date

DEFAULT_CUTOFF = date(2025, 3, 24)
