"""Query registry. Each query takes a session and a folder of the standard tables in ``schemas``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmark.estimates import queries as estimates
from shelfmark.history import queries as history
from shelfmark.models import queries as models
from shelfmark.operators import queries as operators
from shelfmark.plans import queries as plans
from shelfmark.reports import queries as reports
from shelfmark.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (operators, plans, reports, history, streaming, estimates, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
