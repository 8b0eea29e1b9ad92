"""Named queries over a data folder. Each is a function of ``(spark, data_dir)``.

Queries never modify their input. Each writes its output to a new folder, under
``spark.trackatlas.outputDir`` if set, or otherwise in scratch space that lasts until the
application ends.
"""

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "points",
    "tiles",
    "loads",
    "upkeep",
    "reports",
    "layers",
    "tracks",
    "shapes",
    "estimates",
    "models",
    "streams",
)


def catalogue() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql(name: str) -> str:
    """Return a query's independent DuckDB reference SQL, over views named after the tables."""
    folder = resources.files(__name__) / "sql"
    shared_sql, query_sql = (
        (folder / f"{stem}.sql").read_text("utf-8") for stem in ("shared_terms", name)
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_sql})"
