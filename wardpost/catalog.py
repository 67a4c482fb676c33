"""Registry of built-in queries for the CLI, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardpost.plans.billing import queries as billing
from wardpost.plans.fulfilment import queries as fulfilment
from wardpost.plans.intake import queries as intake
from wardpost.plans.models import queries as models
from wardpost.plans.monitoring import queries as monitoring
from wardpost.plans.patients import queries as patients
from wardpost.plans.reporting import queries as reporting
from wardpost.plans.upkeep import queries as upkeep
from wardpost.plans.workqueue import queries as workqueue
from wardpost.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in a `queries` module.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        intake,
        workqueue,
        fulfilment,
        upkeep,
        billing,
        patients,
        reporting,
        monitoring,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
