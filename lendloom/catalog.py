"""Job discovery. Every public function defined in a domain's ``jobs`` module is a job."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from lendloom import plans, streaming

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, grouped by domain."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith(".jobs"):
                for name, member in vars(
                    importlib.import_module(module_info.name)
                ).items():
                    if (
                        inspect.isfunction(member)
                        and member.__module__ == module_info.name
                        and name[0] != "_"
                    ):
                        jobs[name] = member
    return jobs


def get_job_domain(job: Job) -> str:
    return job.__module__.split(".")[-2]


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
