"""Registry of data lake queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hooplake.analytics import queries as analytics
from hooplake.jobs import queries as jobs
from hooplake.models import queries as models
from hooplake.plans import queries as plans
from hooplake.plans import steps
from hooplake.quality import queries as quality
from hooplake.sources import queries as sources

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, steps, sources, jobs, quality, analytics, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
