"""Discovery of the library's jobs and tables for the CLI."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from deskmart import loads, models, plans, streaming
from deskmart.schemas import RAW_TABLES, STORED_TABLES, TableSpec
from deskmart.streaming.jobs import StreamJob


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return public functions whose first parameters are `spark` and `location`, keyed by name."""
    return {
        member.__name__: member
        for member in filter(inspect.isfunction, _iter_public_members())
        if list(inspect.signature(member).parameters)[:2] == ["spark", "location"]
    }


def discover_stream_jobs() -> dict[str, type[StreamJob]]:
    """Return the concrete StreamJob subclasses, keyed by job name."""
    return {
        member.name: member
        for member in filter(inspect.isclass, _iter_public_members())
        if issubclass(member, StreamJob) and not inspect.isabstract(member)
    }


def tables() -> dict[str, TableSpec]:
    """Return specs of the tables that jobs modify, by name. Excludes append-only raw feeds."""
    declared_specs = [
        member for member in _iter_public_members() if isinstance(member, TableSpec)
    ]
    return {
        spec.name: spec
        for spec in (*STORED_TABLES, *declared_specs)
        if spec not in RAW_TABLES
    }


def _iter_public_members() -> Iterator[object]:
    for package in (loads, plans, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            yield from (
                member for name, member in members.items() if not name.startswith("_")
            )
