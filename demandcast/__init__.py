"""Household electricity analytics and next-day demand forecasting on Spark."""

from demandcast.errors import IntegrityError, ModelError, ResumeError
from demandcast.period import STUDY_PERIOD, Period

__all__ = ["STUDY_PERIOD", "IntegrityError", "ModelError", "Period", "ResumeError"]
