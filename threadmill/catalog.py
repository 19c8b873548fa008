"""Job discovery. Jobs are public functions whose first parameters are `spark, data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "exports",
    "graphs",
    "ingest",
    "learning",
    "plans",
    "reports",
    "streaming",
    "text",
    "vectors",
)


def _is_job(value: object) -> bool:
    if not inspect.isfunction(value) or value.__name__.startswith("_"):
        return False
    signature = inspect.signature(value)
    has_job_parameters = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_parameters and signature.return_annotation is DataFrame


def all_jobs() -> dict[str, Job]:
    """Return all tracker jobs keyed by name, in module order."""
    packages = [importlib.import_module(f"threadmill.{name}") for name in JOB_PACKAGES]
    return {
        name: job
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
        for name, job in inspect.getmembers(
            importlib.import_module(module.name), _is_job
        )
    }
