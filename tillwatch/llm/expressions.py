"""A helper for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is referenced, so inside a lambda function it would
    otherwise be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
