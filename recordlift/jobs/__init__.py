"""Ready-made jobs for the tables in ``recordlift.tables``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write outputs accept an output directory,
``out``, which defaults to a new directory under ``spark.checkpoint.dir``. Reusing the same ``out``
continues from the previous run's target and state.

Jobs that can be expressed in plain SQL have a DuckDB reference query in ``sql/<job>.sql``; the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def ready_made_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: this package's public functions that map ``(spark, data_dir)`` to a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_definition
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs


def get_sql_statements() -> dict[str, str]:
    """Return the available reference SQL queries, keyed by job name."""
    files = sorted(
        resources.files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
