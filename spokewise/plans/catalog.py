"""Registry of all named queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokewise.plans import (
    corrections,
    files,
    models,
    network,
    places,
    routes,
    stations,
    streams,
    trips,
    usage,
    weather,
)

TOPICS = (
    files,
    trips,
    corrections,
    usage,
    stations,
    routes,
    weather,
    places,
    network,
    streams,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
