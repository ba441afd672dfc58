"""Job discovery. A job is any public function whose first parameters are `spark` and `source`."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "analytics",
    "quality",
    "orders",
    "campaigns",
    "streaming",
    "mining",
    "models",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"tallyhouse.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]:
                    jobs[name] = function
    return jobs


def summary(job: Job) -> str:
    """Return the first paragraph of a job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
