"""The places table kept current by later lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history
from ..plans.common import raw, scored_places
from ..session import warehouse_root
from ..sources import store
from .common import batch_writer, read_batches, run_available, source_stream, stream_root


def track_places(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply lookups as they arrive, mark closed places, score the open ones again and publish the result.

    Every batch is reduced to the last known values of its places.  Merging
    these gives the same table for any order of arrival and after a restart.
    """
    base = stream_root(spark, data_dir, "track_places", root)
    searches = raw(spark, data_dir, "place_responses")

    def process(batch: DataFrame, batch_id: int) -> DataFrame:
        return history.last_known(history.observations(searches.limit(0), batch), history.place_statuses(batch))

    run_available(source_stream(spark, data_dir, "place_lookups"), f"{base}/checkpoint",
                  batch_writer(f"{base}/known", process), "track_places")
    schema = ", ".join(["place_id string", *[f"{name} {kind}" for name, kind in history.STATE.items()]])
    nothing = raw(spark, data_dir, "place_lookups").limit(0)
    searched = history.last_known(history.observations(searches, nothing), history.place_statuses(nothing))
    looked_up = read_batches(spark, f"{base}/known", f"{schema}, batch_id int").drop("batch_id")
    current = history.current_places(scored_places(spark, data_dir), history.merge_known(searched.unionByName(looked_up)))
    return spark.read.parquet(store.publish_table(current, root or warehouse_root(spark, data_dir), "current_places"))
