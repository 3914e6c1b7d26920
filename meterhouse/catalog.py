"""Registry of queries by name. Each takes a session and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterhouse.fleet import queries as fleet
from meterhouse.models import queries as models
from meterhouse.plans import queries as plans
from meterhouse.quality import queries as quality
from meterhouse.reports import queries as reports
from meterhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, reports, quality, streaming, fleet, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
