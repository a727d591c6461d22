"""Write results to an output folder."""

from pyspark.sql import DataFrame

# CSV needs these options to preserve leading and trailing whitespace, empty strings and line breaks.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


def write_result(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write `df` to a new folder and return a DataFrame that reads it back. Fails if the path already exists.

    Each task writes its own file. Sort order is preserved when the files are read in file name order.
    """
    options = _FORMAT_OPTIONS.get(format, {})
    df.write.save(str(path), format, **options)
    return df.sparkSession.read.load(str(path), format, df.schema, **options)
