"""Query registry: maps names to the public ``(spark, data_dir)`` functions of the ``queries`` modules."""

import inspect

from flightmart.plans.audited import queries as audited
from flightmart.plans.dashboard import queries as dashboard
from flightmart.plans.identity import queries as identity
from flightmart.plans.layered import queries as layered
from flightmart.plans.models import queries as models
from flightmart.plans.network import queries as network
from flightmart.plans.quality import queries as quality
from flightmart.streaming import queries as streaming

QUERIES = {
    name: query
    for module in (
        layered,
        audited,
        quality,
        dashboard,
        network,
        identity,
        models,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
