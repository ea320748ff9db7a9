"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from retail_lake.analytics import queries as analytics
from retail_lake.models import queries as models
from retail_lake.plans import queries as plans
from retail_lake.quality import queries as quality
from retail_lake.steps import queries as steps

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: query
        for module in (plans, quality, analytics, models, steps)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def accepts_date_argument(query: Query) -> bool:
    """Return whether a query accepts a date as its third argument, such as a forecast start date."""
    return any(
        parameter.annotation is date
        for parameter in inspect.signature(query).parameters.values()
    )
