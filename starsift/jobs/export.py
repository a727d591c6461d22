"""Export the rating matrix for downstream tools as one nested record per product."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.operators.relational import collect_by_key, flatten_entries
from starsift.sources.files import Location
from starsift.sources.reviews import rename_to_review_columns

NESTED_FORMATS = ("parquet", "json", "orc")

# Readers of all three formats skip files whose names start with an underscore.
_METADATA_FILE = "_export.json"


def export_matrix(
    matrix: DataFrame, path: str, format: str = "parquet", split_at: int | None = None
) -> None:
    """Write each product's sorted list of (reviewer_id, rating) as plain files under `path`.

    A rerun writes to a sibling staging directory and swaps it in once complete. The previous export is kept
    as `_<name>.earlier-<id>`. Raises FileExistsError if `path` is non-empty and is not an export. See
    `collect_by_key` for the record schema and `split_at`.
    """
    if format not in NESTED_FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(NESTED_FORMATS)}, got {format!r}"
        )
    target_dir = Location(matrix.sparkSession, path)
    run_id = uuid.uuid4().hex[:8]
    is_rerun = target_dir.exists() and bool(target_dir.names())
    if is_rerun and not (target_dir / _METADATA_FILE).exists():
        raise FileExistsError(f"{path} holds something other than an export")

    records = collect_by_key(
        rename_to_review_columns(matrix), "asin", ["reviewer_id", "rating"], split_at
    )
    write_dir = target_dir.beside(f"new-{run_id}") if is_rerun else target_dir
    (write_dir / _METADATA_FILE).create_json(
        {"format": format, "schema": records.schema.jsonValue()}
    )
    records.write.save(str(write_dir), format, "append")
    if is_rerun:
        target_dir.rename(target_dir.beside(f"earlier-{run_id}"))
        write_dir.rename(target_dir)


def read_matrix_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export and flatten it to asin, position, reviewer_id, rating, n_raters."""
    metadata = (Location(spark, path) / _METADATA_FILE).read_json()
    records = spark.read.load(
        str(path), metadata["format"], StructType.fromJson(metadata["schema"])
    )
    return flatten_entries(records, "asin").withColumnRenamed("n_entries", "n_raters")
