"""Pattern detection and analytics for card payments, on Spark."""

from tillwatch.rules import Rules
from tillwatch.session import build_session

__all__ = ["Rules", "build_session"]
