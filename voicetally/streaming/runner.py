"""Run Structured Streaming jobs over files arriving in a directory."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voicetally.scratch import materialize, new_scratch_path
from voicetally.sources.files import HadoopFileSystem
from voicetally.sources.tables import WriteId, Transform


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with a Parquet file source and a `foreachBatch` sink.

    Attributes:
        schema: Schema of the input rows.
        store: Writes one micro-batch. After a restart, Spark replays the same rows with the same
            write id, and tables that have already committed them skip the write.
        result: Reads the output written so far.
        prepare: Optional expensive preprocessing step, such as parsing pages. Its output is
            materialized once per micro-batch, regardless of how often `store` reads it.
        tidy: Compacts the micro-batch output after the stream has ended.
    """

    schema: StructType
    store: Callable[[DataFrame, WriteId], None]
    result: Callable[[], DataFrame]
    prepare: Transform | None = None
    tidy: Callable[[], None] | None = None

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        checkpoint: str,
        files_per_batch: int = 10_000,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the files in `source_path`.

        By default, the query processes the available files and stops. Set `every` to a trigger
        interval, such as "1 minute", to keep polling for new files.
        """
        hadoop_fs = HadoopFileSystem(spark, checkpoint)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(hadoop_fs.read_text(f"{checkpoint}/metadata"))["id"]
            df = materialize(batch) if self.prepare else batch
            self.store(df, WriteId(f"stream {stream_id}", batch_id))

        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        source_stream = reader.parquet(source_path, recursiveFileLookup=True)
        stream = self.prepare(source_stream) if self.prepare else source_stream
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint)

    def finish(self) -> DataFrame:
        """Run the optional compaction step after the last micro-batch and return the result."""
        if self.tidy:
            self.tidy()
        return self.result()

    def backfill(self, df: DataFrame, deliveries: int = 3) -> DataFrame:
        """Replay all rows of an existing table through the stream and return the result.

        Rows are split into `deliveries` batches in no particular order. The query stops after
        each batch and resumes from its checkpoint, as it does when run on a schedule.
        """
        spark = df.sparkSession
        scratch_path = new_scratch_path(spark, "stream")
        batched_df = df.withColumn(
            "delivery", monotonically_increasing_id() % deliveries
        )
        batched_df.write.partitionBy("delivery").parquet(f"{scratch_path}/pending")
        hadoop_fs = HadoopFileSystem(spark, scratch_path)
        for partition_dir in hadoop_fs.names(f"{scratch_path}/pending"):
            hadoop_fs.move(
                f"{scratch_path}/pending/{partition_dir}",
                f"{scratch_path}/inbox/{partition_dir}",
            )
            self.start(
                spark, f"{scratch_path}/inbox", f"{scratch_path}/checkpoint"
            ).awaitTermination()
        return self.finish()
