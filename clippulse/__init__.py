"""Engagement analytics for social posts about videos, on Spark."""

from clippulse.settings import Settings
from clippulse.warehouse import Warehouse

__all__ = ["Settings", "Warehouse"]
