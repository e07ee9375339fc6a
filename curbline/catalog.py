"""Registry of data directory jobs, keyed by name. A job is a function of ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbline.analytics import jobs as analytics
from curbline.models import jobs as models
from curbline.network import jobs as network
from curbline.plans import jobs as plans
from curbline.quality import jobs as quality
from curbline.streaming import jobs as streaming
from curbline.warehouse import jobs as warehouse

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (plans, warehouse, quality, analytics, streaming, network, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def writes_output(job: Job) -> bool:
    """Return whether the job accepts an ``output_dir``, meaning it writes its own output."""
    return "output_dir" in inspect.signature(job).parameters
