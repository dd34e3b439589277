"""Replay historical data through a streaming job to rebuild its tables or test a change."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import run_concurrently, new_work_folder
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.runner import StreamingJob

DEFAULT_NUM_DELIVERIES = 3


def replay(
    job: StreamingJob,
    warehouse: Warehouse,
    history_df: DataFrame,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Replay all rows in arrival order, split into up to ``deliveries`` chunks. The job restarts between chunks."""
    spark = warehouse.spark
    arrival = F.col(job.feed.arrival)
    min_arrival, max_arrival = history_df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return
    boundaries = sorted(
        {
            min_arrival + (max_arrival + 1 - min_arrival) * i // deliveries
            for i in range(deliveries + 1)
        }
    )
    chunks_by_dir = {
        new_work_folder(spark, "delivery"): history_df.filter(
            arrival.between(start, next_start - 1)
        )
        for start, next_start in pairwise(boundaries)
    }
    run_concurrently(
        spark,
        *(
            partial(job.feed.land, chunk_df, str(chunk_dir))
            for chunk_dir, chunk_df in chunks_by_dir.items()
        ),
    )
    landing_dir = new_work_folder(spark, "landing")
    for chunk_dir in chunks_by_dir:
        chunk_dir.move_into(landing_dir)
        job.drain(warehouse, str(landing_dir))
