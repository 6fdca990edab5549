"""Track shapefile arrivals and queue complete datasets for loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.sources import shapefile
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.streaming.feed import process_available_batches, open_input_stream
from tractile.workspace import materialize, new_scratch_path


def stream_shapefile_arrivals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Track required files in ``output/datasets``, and add each complete dataset to ``output/load_queue`` once.

    Files arrive as rows in the ``feed`` folder, or are replayed from ``boundary_files`` if none is given.
    They may arrive out of order and with any delay; the streaming state is one small row per dataset.
    """
    output = output or new_scratch_path(spark, "stream_shapefile_arrivals")
    datasets_table = Table(spark, f"{output}/datasets", key=["dataset"])
    queue_table = Table(spark, f"{output}/load_queue")
    arrival_status = (
        shapefile.filter_dataset_files(
            open_input_stream(
                InputTables(spark, data_dir), "boundary_files", output, feed
            )
        )
        .filter(f"content IS NOT NULL AND ending IN {shapefile.REQUIRED_EXTENSIONS}")
        .groupBy("dataset")
        .agg(
            expr("size(collect_set(ending)) AS n_files"),
            expr("min(received_at) AS first_at"),
            expr("max(received_at) AS last_at"),
        )
        .selectExpr(
            "dataset",
            f"IF(n_files = {len(shapefile.REQUIRED_EXTENSIONS)}, 'ready', 'waiting') AS state",
            "n_files",
            "first_at",
            "IF(state = 'ready', last_at, NULL) AS ready_at",
            "(unix_micros(ready_at) - unix_micros(first_at)) DIV 1000000 AS wait_seconds",
        )
    )

    def write_batch(updates: DataFrame, batch_id: int | None) -> None:
        updates = materialize(updates)
        ready = updates.filter("state = 'ready'").selectExpr("dataset", "ready_at")
        queue_table.append(
            (
                ready.join(queue_table.read(), "dataset", "left_anti")
                if queue_table.exists()
                else ready
            ),
            batch_id,
        )
        datasets_table.upsert(updates, batch_id)

    process_available_batches(arrival_status, write_batch, output, mode="update")
    return datasets_table.read()
