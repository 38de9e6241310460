"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barograph.plans import (
    cubes,
    downloads,
    full_run,
    geography,
    index,
    indicators,
    markets,
    models,
    quality,
    revisions,
    steps,
    validation,
)
from barograph.streaming import downloads as download_streams
from barograph.streaming import markets as market_streams
from barograph.streaming import revisions as revision_streams

_JOB_MODULES = (
    full_run,
    indicators,
    index,
    validation,
    geography,
    cubes,
    markets,
    quality,
    downloads,
    revisions,
    models,
    market_streams,
    revision_streams,
    download_streams,
    steps,
)

# Register every public function defined in the modules above as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
