"""Every runnable job by name, for command-line and scheduler use."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskweave.plans import accounts, churn, cleaning, pipelines, security, staging, timeline

_MODULES = (security, staging, accounts, churn, cleaning, pipelines, timeline)


def _runs_on_a_folder(fn) -> bool:
    """True for functions called as ``fn(spark, raw_dir)``: two positional
    parameters and defaults for the rest."""
    params = list(inspect.signature(fn).parameters.values())
    if len(params) < 2 or params[0].name != "spark":
        return False
    return all(p.default is not inspect.Parameter.empty for p in params[2:])


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules, keyed by their names."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                if _runs_on_a_folder(fn):
                    found.setdefault(name, fn)
    return dict(sorted(found.items()))
