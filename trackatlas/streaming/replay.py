"""Replay a stored table through a streaming job, for backfills or test runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import StreamingQuery

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    arrival: str,
    deliver: Callable[[DataFrame], None],
    start_job: Callable[[], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Deliver all rows unchanged in batches of roughly equal size, running the job after each.

    ``arrival`` is a non-null integer SQL expression that orders the rows. The job terminates after
    each batch and restarts from its checkpoint for the next. No job in this library depends on
    row order or on how a delivered batch is split into micro-batches.
    """
    arrival_col = expr(arrival)
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        percentiles
        and df.select(percentile_approx(arrival_col, percentiles, 100)).first()[0]
    )
    batches, remaining_df = [], df
    for boundary in sorted(set(boundaries or [])):
        batches.append(remaining_df.where(arrival_col <= boundary))
        remaining_df = df.where(arrival_col > boundary)
    for batch_df in [*batches, remaining_df]:
        deliver(batch_df)
        start_job().awaitTermination()
