"""Shared helpers for starting streaming jobs and managing their checkpoints, settings and tables."""

from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources.files import Location
from starsift.sources.versioned import VersionedTable


class RunningStream(NamedTuple):
    """A started streaming query and its output table."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


class StreamJobContext:
    """The storage folder and trigger of a streaming job. Restarting with the same folder resumes the job.

    With an `interval` such as "1 minute", the job keeps running. Without one, it processes the available
    data and stops, which suits scheduled runs.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = str(folder)
        self.interval = interval

    def table(self, schema: StructType | str, name: str = "table") -> VersionedTable:
        """Get or create one of the job's tables. It is empty until the first batch."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return VersionedTable(self.spark, f"{self.folder}/{name}").create(schema)

    def fixed(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a static table, such as a model, that is computed on the first run and reloaded on restarts."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}")
        if not table.version:
            table.replace(compute())
        return table.read()

    def pin(self, **settings: Any) -> None:
        """Persist the settings that the job's state depends on; raise ValueError if they differ on restart."""
        settings_file = Location(self.spark, f"{self.folder}/settings.json")
        if not settings_file.exists():
            settings_file.create_json(settings)
            return
        saved_settings = settings_file.read_json()
        if changed_keys := [
            name
            for name, value in settings.items()
            if saved_settings.get(name) != value
        ]:
            raise ValueError(
                f"cannot resume {self.folder} with another {', '.join(changed_keys)}"
            )

    def start(
        self,
        stream: DataFrame,
        mode: str,
        table: VersionedTable,
        process_batch: Callable[[DataFrame, int], None],
    ) -> RunningStream:
        """Run `process_batch` on every batch. It must be idempotent, because a restart can replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return RunningStream(
            writer.start(checkpointLocation=f"{self.folder}/checkpoint"), table
        )

    def start_upserts(self, aggregated_df: DataFrame, keys: list[str]) -> RunningStream:
        """Maintain a streaming aggregate in the state store, and upsert only the groups that each batch changed."""
        table = self.table(aggregated_df.schema)
        return self.start(
            aggregated_df,
            "update",
            table,
            lambda batch_df, _: table.upsert(batch_df, keys),
        )


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether a batch has yet to be committed to `table`, whose commits must set `batch` in `marks`."""
    return batch_id > table.marks.get("batch", -1)
