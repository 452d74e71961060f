"""Finding the queries by name, for the command line."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelgauge.models import queries as models
from reelgauge.plans.catalogue import queries as catalogue
from reelgauge.plans.movies import queries as movies
from reelgauge.plans.ratings import queries as ratings
from reelgauge.plans.weather import queries as weather
from reelgauge.plans.wiki import queries as wiki
from reelgauge.streaming import queries as streams

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Every function of a session and a data folder, in the order of its definition."""
    modules = (wiki, catalogue, movies, ratings, weather, streams, models)
    return {
        query.__name__: query
        for module in modules
        for query in _get_public_functions(module)
    }


def _get_public_functions(module: ModuleType) -> list[Query]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    ]
