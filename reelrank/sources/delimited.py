"""Read and write the raw input format: headerless, ``::``-delimited ISO-8859-1 files.

Files are read as text and parsed with column expressions. Spark's CSV reader would treat quotes
specially, accept numbers such as ``1e3``, and validate only the columns left after column pruning,
so counting and collecting the same file would give inconsistent results.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from reelrank.sources import filesystem, schemas

SEPARATOR = "::"
ENCODING = "ISO-8859-1"
FILE_SCHEMAS = {
    "ratings": schemas.RATINGS,
    "movies": schemas.MOVIES,
    "users": schemas.USERS,
}

# Patterns for valid numeric fields, and for characters that are not allowed in a line.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
FORBIDDEN_CHARACTER_PATTERN = r"[\r\n\x{100}-\x{10FFFF}]"
# The UTF-8 byte order mark (BOM), decoded as ISO-8859-1.
BYTE_ORDER_MARK = "\xef\xbb\xbf"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a decoded ``line`` column. Accepts LF or CRLF line endings."""
    _require_path_exists(spark, path)
    decoded = F.decode(F.col("value").cast("binary"), ENCODING)
    line = F.when(
        F.col("value").endswith("\r"), F.left(decoded, F.length(decoded) - 1)
    ).otherwise(decoded)
    return spark.read.text(path, lineSep="\n").select(line.alias("line"))


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    for path in paths:
        _require_path_exists(spark, path)
    files_df = spark.read.format("binaryFile").load(paths)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(F.zeroifnull(digest))).first()[0]


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column to a directory of files in the raw input format.

    Each forbidden character is replaced with a carriage return and a question mark, so the record
    stays on one line and is still malformed when read back. A line that starts with a BOM is
    preceded by a blank line, because the reader would strip those bytes at the start of a file.
    """
    line = F.regexp_replace("line", FORBIDDEN_CHARACTER_PATTERN, "\r?")
    prefix = F.when(F.col("line").startswith(BYTE_ORDER_MARK), "\n").otherwise("")
    encoded = F.encode(F.concat(prefix, line), ENCODING).cast("string")
    lines_df.select(encoded).write.mode("overwrite").text(path, lineSep="\n")


def parse_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse non-blank lines into typed columns, with a non-null ``reason`` for malformed ones."""
    fields = StructType.fromDDL(schema).fields
    # A generator is evaluated once per row, whereas a plain column is inlined into every filter.
    split_expr = F.inline(
        F.array(F.struct("line", F.split("line", SEPARATOR).alias("pieces")))
    )
    raw_cols = [
        F.nullif(F.get("pieces", index), F.lit("")) for index in range(len(fields))
    ]
    invalid_number_checks = [
        _is_invalid_number(raw_col, field)
        for raw_col, field in zip(raw_cols, fields)
        if isinstance(field.dataType, NumericType)
    ]
    reason = (
        F.when(F.col("line").rlike(FORBIDDEN_CHARACTER_PATTERN), "bad_character")
        .when(F.size("pieces") < len(fields), "too_few_fields")
        .when(F.size("pieces") > len(fields), "too_many_fields")
        .when(reduce(or_, invalid_number_checks, F.lit(False)), "bad_number")
    )
    typed_cols = [
        raw_col.try_cast(field.dataType).alias(field.name)
        for raw_col, field in zip(raw_cols, fields)
    ]
    non_blank_df = lines_df.select(split_expr).filter(F.trim("line") != "")
    return non_blank_df.select(*typed_cols, "line", reason.alias("reason"))


def filter_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, keeping only the typed columns."""
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def count_parse_results(parsed_df: DataFrame, file_name: str) -> DataFrame:
    """Count each distinct malformed line, and all valid lines in one row with a null ``reason``."""
    malformed_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    grouped = parsed_df.groupBy(
        F.lit(file_name).alias("file_name"), malformed_line, "reason"
    )
    return grouped.agg(F.count("*").alias("occurrences"))


def filter_malformed_lines(counts_df: DataFrame) -> DataFrame:
    """Return the rows from ``count_parse_results`` that should be quarantined."""
    return counts_df.filter(F.col("reason").isNotNull())


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read raw files into typed rows, dropping malformed lines but doing no other cleaning."""
    return filter_valid_rows(parse_lines(read_lines(spark, path), schema))


def _require_path_exists(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"The raw file {path} is missing.")


def _is_invalid_number(raw_col: Column, field: StructField) -> Column:
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else DECIMAL_PATTERN
    )
    return raw_col.isNotNull() & (
        ~raw_col.rlike(pattern) | raw_col.try_cast(field.dataType).isNull()
    )
