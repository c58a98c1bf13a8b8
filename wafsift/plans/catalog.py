"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wafsift.plans import (
    autoencoders,
    clients,
    forests,
    ingest,
    recon,
    reports,
    schedule,
    sites,
    streams,
    traversal,
    windows,
)

QUERY_MODULES = (
    ingest,
    sites,
    traversal,
    forests,
    windows,
    recon,
    autoencoders,
    clients,
    schedule,
    reports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
