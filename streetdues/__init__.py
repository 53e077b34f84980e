"""Spark pipelines that compute the compensation a city owes its businesses for street closures."""

from streetdues.policy import STANDARD, Period, Policy

__all__ = ["STANDARD", "Period", "Policy"]
