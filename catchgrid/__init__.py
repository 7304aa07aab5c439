"""Spread reported fisheries catch over ocean grid cells, on Spark."""

from catchgrid.rules import Repairs

__all__ = ["Repairs"]
