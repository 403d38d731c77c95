"""Well-formed CSV with a header and explicit schema, for exports and hand-edited lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.projection import nullify_empty
from tallyhouse.sources.store import TableStore

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_TIMESTAMP_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new CSV folder; nulls and empty strings become empty fields."""
    nullify_empty(df).write.options(**_CSV_OPTIONS, **_TIMESTAMP_WRITE_OPTIONS).csv(
        folder
    )


def read_typed_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with an explicit schema, preserving case and spaces in column names.

    The read fails if the header differs from the schema or a value cannot be parsed as its type.
    Values may contain line breaks unless ``multi_line`` is off, which lets Spark split large files.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=multi_line)
    return nullify_empty(reader.csv(path, mode="FAILFAST", enforceSchema=False))


def load_typed_csv(
    store: TableStore, name: str, path: str, schema: StructType | str
) -> DataFrame:
    """Overwrite a stored table with the typed contents of CSV files and return it."""
    return store.overwrite(name, read_typed_csv(store.spark, path, schema))
