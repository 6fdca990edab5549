"""Helpers for opening Parquet file streams and processing all available micro-batches.

A job checkpoints its progress in ``<output>/checkpoint``. When restarted with the same output, it
resumes from the checkpoint; an interrupted batch is replayed with the same batch ID.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from tractile.sources.files import Folder
from tractile.sources.inputs import SCHEMAS, InputTables
from tractile.sources.table import is_table

# Target number of batches for a table replay. More are used if needed to respect MAX_FILES_PER_BATCH.
REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 50_000
_MAX_ROWS_PER_FILE = 250_000


def open_input_stream(
    inputs: InputTables, table_name: str, output: str, feed: str | None = None
) -> DataFrame:
    """Stream a table's rows from the files that arrive in ``feed``, or replay the table if no feed is given."""
    files_per_batch = MAX_FILES_PER_BATCH
    if feed is None:
        feed = _prepare_replay_folder(inputs, table_name, output)
        n_files = len(
            inputs.spark.read.schema(SCHEMAS[table_name]).parquet(feed).inputFiles()
        )
        files_per_batch = min(files_per_batch, max(1, round(n_files / REPLAY_BATCHES)))
    return (
        inputs.spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed)
    )


def _prepare_replay_folder(inputs: InputTables, table_name: str, output: str) -> str:
    """Return the table's path, or a re-split copy if it has a commit log or too few files (batches read whole files)."""
    source_df = inputs[table_name]
    output_folder = Folder(inputs.spark, output)
    if not output_folder.exists("replay.json"):
        if len(source_df.inputFiles()) >= REPLAY_BATCHES and not is_table(
            inputs.spark, inputs.path(table_name)
        ):
            return inputs.path(table_name)
        replay_subfolder = f"replay-{uuid.uuid4().hex}"
        rows_per_file = min(
            math.ceil(source_df.count() / REPLAY_BATCHES), _MAX_ROWS_PER_FILE
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{output}/{replay_subfolder}"
        )
        output_folder.write_json("replay.json", {"folder": replay_subfolder})
    return f"{output}/{output_folder.read_json('replay.json')['folder']}"


def process_available_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int | None], None],
    output: str,
    mode: str = "append",
) -> None:
    """Call ``write_batch`` with each available micro-batch and its batch ID, then return.

    If no data has ever arrived, call it with an empty DataFrame and no batch ID so that its tables are created.
    """
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer.foreachBatch(write_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not Folder(stream.sparkSession, output).names("checkpoint/commits"):
        write_batch(stream.sparkSession.createDataFrame([], stream.schema), None)
