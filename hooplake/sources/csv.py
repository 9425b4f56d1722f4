"""Read and write CSV in the delivery format: UTF-8, comma-delimited, with a header and quotes escaped by doubling.

A source is a file or a folder of part files, each with its own header. See `csv_fields` for the parsing rules. File
size and cluster size affect only read parallelism.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hooplake.errors import InvalidArgument
from hooplake.sources.csv_fields import MALFORMED, Dialect, malformed, typed
from hooplake.sources.csv_lines import read_records
from hooplake.sources.inference import with_inferred_types

CSV_SUFFIX = ".csv"
PARQUET_SUFFIX = ".parquet"
ROWS_PER_PART = 1_000_000

# The same dialect expressed as options for Spark's built-in CSV reader and writer.
SPARK_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

Schema = StructType | str | None


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: Schema = None,
    infer: bool = False,
    **dialect: str,
) -> DataFrame:
    """Read a CSV source with `split_scan`. Without a `schema`, all columns are strings unless `infer` is set.

    Remaining options, such as `delimiter=";"`, are passed to `Dialect`.
    """
    df = split_scan(spark, path, schema, Dialect(**dialect))
    return with_inferred_types(df) if infer and schema is None else df


def split_scan(
    spark: SparkSession, path: str, schema: Schema = None, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read a CSV source with multiple tasks per file, even if it has multiline fields. Empty fields become null.

    The reading job fails on a malformed record or a header that does not match the schema (ignoring case).
    """
    text, fields = F.col("text"), F.col("fields")
    records = read_records(spark, path, dialect).withColumn(
        "fields", dialect.fields(text)
    )
    if schema is None:
        header_fields = F.transform(
            fields, lambda field: dialect.text_of(dialect.empty_to_null(field))
        )
        header = records.where("is_header").select(header_fields).first()
        names = [name or f"_c{i}" for i, name in enumerate(header[0] if header else [])]
        schema = StructType([StructField(name, StringType()) for name in names])
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    expected_header = dialect.delimiter.join(columns.names)
    # A case-insensitive regex avoids the 1-2 second startup cost of a session's first `lower` call.
    header_pattern = (
        rf"(?iu)\A{re.escape(expected_header.replace(dialect.quote, ''))}\z"
    )
    is_data = (
        F.when(
            F.size(fields) != len(columns),
            malformed(f"not {len(columns)} fields", text),
        )
        .when(~F.col("is_header"), True)
        .when(F.replace(text, F.lit(dialect.quote)).rlike(header_pattern), False)
        .otherwise(malformed(f"the header is not {expected_header}", text))
    )
    # Unlike a filter, `explode` blocks predicate pushdown, so the caller's predicates never run on the header.
    df = records.select(F.explode(F.when(is_data, F.array(fields))).alias("fields"))
    # Separate projections extract and unquote each field once, however often it is referenced downstream. A single
    # projection would make the generated code for a box score line too large for the JVM to optimize.
    extracted = df.select(
        *(
            dialect.empty_to_null(F.get(fields, i)).alias(f"_{i}")
            for i in range(len(columns))
        )
    )
    unquoted = extracted.select(
        *(dialect.text_of(extracted[name]).alias(name) for name in extracted.columns)
    )
    return unquoted.select(
        *(
            typed(unquoted[i], column.dataType).alias(column.name)
            for i, column in enumerate(columns)
        )
    )


def csv_write(
    df: DataFrame, path: str, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write a folder of CSV part files. All values except empty strings round-trip through `csv_scan`.

    With `gzip`, the files are compressed and not splittable, so each is read by a single task.
    """
    writer = df.write.options(
        **SPARK_DIALECT,
        **(_GZIP_OPTIONS if gzip else {}),
        maxRecordsPerFile=ROWS_PER_PART,
    )
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path, mode)


def csv_to_parquet(
    spark: SparkSession,
    source: str,
    schema: Schema = None,
    target: str | None = None,
    **scan_options,
) -> str:
    """Convert a CSV source to a new Parquet table, by default in the same parent folder, and return its path."""
    source = source.rstrip("/")
    if not source.endswith(CSV_SUFFIX):
        raise InvalidArgument(f"{source} does not end in {CSV_SUFFIX}")
    target = target or source.removesuffix(CSV_SUFFIX) + PARQUET_SUFFIX
    csv_scan(spark, source, schema, **scan_options).write.parquet(target)
    return target


def is_malformed_csv(error: Exception) -> bool:
    """Return whether `error` was caused by malformed CSV data and is therefore not retryable."""
    return f"[USER_RAISED_EXCEPTION] {MALFORMED}" in str(error)
