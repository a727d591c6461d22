"""Read and write raw text files as DataFrames with a `line` column.

Jobs that do not track their input accept any file, folder or glob pattern. Incremental jobs, which track
what they have loaded, require a *landing folder* in which each delivery is a `batch_no=<number>` partition
of text files. A delivery should be moved into place only after it is fully written.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starsift.session import get_parallelism
from starsift.sources.files import Location
from starsift.workspace import create_small_df

_FILES_PER_TASK = 8


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all files at `path`. Fails if the path does not exist."""
    if not path:
        raise ValueError("the path of the input files is missing")
    return spark.read.text(str(path), recursiveFileLookup=True).toDF("line")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the files under `input_dir`, processing each file once as it arrives."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(str(input_dir), recursiveFileLookup=True)
        .toDF("line")
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits the files per micro-batch and never skips a file because of its age."""
    max_files = files_per_batch or _FILES_PER_TASK * get_parallelism(spark)
    return spark.readStream.options(maxFilesPerTrigger=max_files, maxFileAge="36500d")


def list_deliveries(spark: SparkSession, landing_dir: str) -> list[int]:
    """Return the batch numbers of the deliveries in `landing_dir`, in ascending order."""
    return sorted(set(_list_delivery_folders(spark, landing_dir).values()))


def read_deliveries(
    spark: SparkSession,
    landing_dir: str,
    only: Iterable[int] | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read `batch_no` and `line` from all deliveries, or from the batch numbers listed in `only`.

    If `numbered` is set, each line starts with an ID and a tab, and the ID is parsed into a `line_id` column.
    """
    batch_no_by_path = _list_delivery_folders(spark, landing_dir)
    selected_batches = set(batch_no_by_path.values() if only is None else only)
    if paths := [
        path
        for path, batch_no in batch_no_by_path.items()
        if batch_no in selected_batches
    ]:
        lines = (
            spark.read.schema("line string, batch_no int")
            .option("basePath", str(landing_dir))
            .text(paths)
        )
    else:
        lines = create_small_df(spark, [], "line string, batch_no int")
    if not numbered:
        return lines.select("batch_no", "line")
    parts = F.split("line", "\t", 2)
    return lines.select(
        parts[0].cast("long").alias("line_id"), "batch_no", parts[1].alias("line")
    )


def write_deliveries(lines: DataFrame, landing_dir: str, numbered: bool = False) -> str:
    """Write archived lines to a new landing folder so that file-based jobs can replay them."""
    line = F.concat_ws("\t", "line_id", "line") if numbered else F.col("line")
    lines.select("batch_no", line).write.partitionBy("batch_no").text(landing_dir)
    if not list_deliveries(lines.sparkSession, landing_dir):
        # A stream needs at least one file to trigger a micro-batch and publish its empty result.
        lines.select(line).limit(0).write.text(f"{landing_dir}/batch_no=0")
    return landing_dir


def _list_delivery_folders(spark: SparkSession, landing_dir: str) -> dict[str, int]:
    matches = (
        re.fullmatch(r"batch_no=(-?\d+)", name)
        for name in Location(spark, landing_dir).names()
    )
    return {f"{landing_dir}/{match[0]}": int(match[1]) for match in matches if match}
