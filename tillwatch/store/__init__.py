"""Tables and folders that store job state and results."""

from tillwatch.store.layout import Store
from tillwatch.store.table import Table

__all__ = ["Store", "Table"]
