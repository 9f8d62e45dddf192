"""Entry points that run each job and model on a directory of source tables. Each takes ``(spark, data_dir)``.

Jobs write to a new schema in the cluster's scratch space, and the function reads the output back and returns it.
To write to a persistent warehouse, call the job in ``martwright.plans`` or ``martwright.streaming`` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.queries import (
    audits,
    estimates,
    files,
    marts,
    models,
    passengers,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            models,
            files,
            weather,
            passengers,
            audits,
            marts,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
