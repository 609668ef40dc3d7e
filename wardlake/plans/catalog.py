"""Job discovery and parameter parsing for the CLI."""

from __future__ import annotations

import inspect
import textwrap
import typing
from collections.abc import Callable, Mapping
from datetime import date, datetime
from types import UnionType

from pyspark.sql import DataFrame

from wardlake.plans import (
    capture,
    changes,
    end_to_end,
    layers,
    loading,
    mutations,
    quality,
    reports,
    streams,
    topics,
)

_JOB_MODULES = (
    loading,
    capture,
    mutations,
    end_to_end,
    streams,
    layers,
    topics,
    changes,
    quality,
    reports,
)
_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the job modules that takes ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def describe_jobs() -> str:
    """Return help text listing each job's name, CLI parameters and docstring."""
    return "\n\n".join(
        f"{name}({', '.join(_get_parameter_parsers(job))})\n{textwrap.indent(inspect.getdoc(job), '    ')}"
        for name, job in discover_jobs().items()
    )


def parse_parameters(
    job: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> dict[str, object]:
    """Parse string values into a job's keyword arguments. Dates and timestamps must be in ISO 8601 format."""
    parsers = _get_parameter_parsers(job)
    if unknown := raw_params.keys() - parsers.keys():
        raise ValueError(
            f"{job.__name__} takes no {min(unknown)}; its parameters are: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](value) for name, value in raw_params.items()}


def _get_parameter_parsers(
    job: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    return {
        name: _PARSERS[param_type]
        for name, hint in typing.get_type_hints(job).items()
        for param_type in (
            typing.get_args(hint) if isinstance(hint, UnionType) else [hint]
        )
        if param_type in _PARSERS and name != "data_dir"
    }
