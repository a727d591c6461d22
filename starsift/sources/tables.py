"""Warehouse readers. Each table is stored in one folder as `<name>.parquet`, either a file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.session import get_conf_bytes
from starsift.sources.deliveries import create_file_stream_reader
from starsift.sources.files import Location

SCHEMAS = {
    "reviews": (
        "review_id long, batch_no int, asin string, reviewer_id string, overall double, verified boolean, "
        "unix_review_time long, review_text string"
    ),
    "review_lines": "line_id long, batch_no int, line string",
    "targets": "asin string",
    "transaction_log": "txn_id long, batch_no int, ts timestamp_ntz, user_id string, amount double",
    "transaction_lines": "line_id long, batch_no int, line string",
    "documents": "doc_id long, text string",
    "labelled_sets": "label string, elements array<string>",
    "dense_rows": "i long, label string, cells array<double>",
    "matrix_entries": "label string, i long, j long, v double",
    "vector_entries": "pair_id long, side int, idx long, v double",
}


def load_table(
    spark: SparkSession, warehouse: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set `spread` before expensive per-row work. A table with so few row groups that most cores would
    be idle is then repartitioned across all cores; a large table keeps its partitioning.
    """
    path = f"{warehouse}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_needed(df, path) if spread else df


def stream_table(
    spark: SparkSession, warehouse: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table's existing and new files as a stream. See `load_table` for `spread`."""
    # A streaming source must be a folder or a glob; the braces turn even a single file path into a glob.
    df = (
        create_file_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{warehouse}/{{{name}.parquet}}")
    )
    return _repartition_if_needed(df, f"{warehouse}/{name}.parquet") if spread else df


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_files, total_bytes = Location(spark, path).usage()
    num_splits = max(
        num_files,
        total_bytes // get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"),
    )
    return df.repartition(num_cores) if 2 * num_splits <= num_cores else df
