"""Save and load fitted model parameters as a single line of JSON."""

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def save_parameters(spark: SparkSession, folder: str, **parameters: Any) -> None:
    """Save model parameters to ``folder``. Fails if it already contains parameters."""
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(parameters)))
    json_df.write.text(f"{folder}/parameters")


def load_parameters(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Load the model parameters that ``save_parameters`` wrote to ``folder``."""
    return json.loads(spark.read.text(f"{folder}/parameters").first().value)
