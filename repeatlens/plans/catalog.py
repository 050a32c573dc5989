"""Registry of queries and streams by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from repeatlens.plans import streams
from repeatlens.plans.cleaning import queries as cleaning
from repeatlens.plans.evaluation import queries as evaluation
from repeatlens.plans.explanations import queries as explanations
from repeatlens.plans.features import queries as features
from repeatlens.plans.ingest import queries as ingest
from repeatlens.plans.profiling import queries as profiling
from repeatlens.plans.retention import queries as retention
from repeatlens.plans.training import queries as training
from repeatlens.streaming.base import StreamJob


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions that take ``data_dir``, keyed by name."""
    modules = (
        ingest,
        cleaning,
        profiling,
        features,
        training,
        evaluation,
        explanations,
        retention,
    )
    return {
        name: query
        for name, query in _get_public_functions(*modules).items()
        if has_parameter(query, "data_dir")
    }


def discover_streams() -> dict[str, Callable[..., StreamJob]]:
    """Return the streaming job factories, keyed by name."""
    return _get_public_functions(streams)


def has_parameter(function: Callable, parameter: str) -> bool:
    """Return whether ``function`` has a parameter with the given name."""
    return parameter in inspect.signature(function).parameters


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
