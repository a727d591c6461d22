"""Read and parse payment files: headerless, unquoted CSV with the amount in the last field.

The default layout is record number, timestamp, user ID, any number of memo fields, amount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import once
from starsift.functions.numeric import is_finite
from starsift.functions.text import WHITE_SPACE, strip
from starsift.sources.deliveries import read_lines, stream_lines

USER_FIELD_INDEX = 2
TIME_FIELD_INDEX = 1
STATUS_LOADED = "loaded"

# A cast alone would also accept NaN, 12d and hexadecimal numbers, or a timestamp without seconds.
_AMOUNT_PATTERN = (
    rf"\A[{WHITE_SPACE}]*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"
)
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def read_transactions(
    spark: SparkSession, path: str, key_index: int = USER_FIELD_INDEX
) -> DataFrame:
    """Read the valid payments from all files under `path`. Columns: user_id, ts, amount."""
    return filter_valid_payments(parse_payments(read_lines(spark, path), key_index))


def stream_transactions(
    spark: SparkSession,
    input_dir: str,
    key_index: int = USER_FIELD_INDEX,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_transactions` that processes each file once."""
    return filter_valid_payments(
        parse_payments(stream_lines(spark, input_dir, files_per_batch), key_index)
    )


def filter_valid_payments(parsed_df: DataFrame) -> DataFrame:
    """Return the payments that `parse_payments` marked as `loaded`."""
    return parsed_df.where(F.col("status") == STATUS_LOADED).select(
        "user_id", "ts", "amount"
    )


def parse_payments(lines: DataFrame, key_index: int = USER_FIELD_INDEX) -> DataFrame:
    """Add status, user_id, ts and amount to a batch or streaming DataFrame with a `line` column.

    The user ID is taken verbatim from the field at the zero-based `key_index`. The status is `too_few_fields`
    if no field follows it, `bad_amount` if the last field is not a finite decimal, and `loaded` otherwise.
    Parsed values are null for rejected lines. An invalid timestamp becomes null but never rejects the line.
    """
    if key_index < 0:
        raise ValueError(
            f"the user field's position must not be negative, got {key_index}"
        )
    amount = F.regexp_extract(F.element_at("_fields", -1), _AMOUNT_PATTERN, 1).try_cast(
        "double"
    )
    fields_df = lines.withColumn(
        "_fields", once(F.split(strip("line"), ","))
    ).withColumn("_number", once(amount))

    has_required_fields = F.size("_fields") > key_index + 1
    is_valid = has_required_fields & is_finite("_number")
    raw_ts = F.get("_fields", TIME_FIELD_INDEX)
    return fields_df.select(
        *lines.columns,
        F.when(is_valid, STATUS_LOADED)
        .when(has_required_fields, "bad_amount")
        .otherwise("too_few_fields")
        .alias("status"),
        F.when(is_valid, F.get("_fields", key_index)).alias("user_id"),
        F.when(
            is_valid & raw_ts.rlike(_TIMESTAMP_PATTERN),
            raw_ts.try_cast("timestamp_ntz"),
        ).alias("ts"),
        F.when(is_valid, F.col("_number")).alias("amount"),
    )
