"""Parse raw lines into typed records once, so downstream jobs do not have to."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trackatlas.operators.points import validate_lines
from trackatlas.sources.tables import write_table


def ingest_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid points and quarantined rows, and return both as written.

    A single write produces the ``output=points`` and ``output=quarantine`` partitions, so the input
    is scanned once and both are committed together.
    """
    routed = validate_lines(lines).withColumns(
        {
            "line": expr("IF(fault IS NULL, NULL, line)"),
            "output": expr("IF(fault IS NULL, 'points', 'quarantine')"),
        }
    )
    written = write_table(routed, path, partition_by=["output"])
    points = written.where("output = 'points'").drop("output", "line", "fault")
    quarantine = written.where("output = 'quarantine'").drop(
        "output", "lat_e7", "lon_e7"
    )
    return points, quarantine
