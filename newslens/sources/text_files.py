"""Round-trip-safe readers and writers for CSV files and link lists."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from newslens.sources import storage

COMMA = ","
PIPE = "|"

# By default Spark escapes with backslashes, trims fields and ends records at any newline; these follow RFC 4180.
CSV_READ_OPTIONS = {"encoding": "UTF-8", "escape": '"', "multiLine": "true"}
CSV_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a record and its line ending. A quote starts a quoted section only at the start of a field or after
# another quote; elsewhere it is a literal.
_FIRST_RECORD_PATTERN = re.compile(
    rb'((?:(?<![^,|"])"[^"]*+"|(?<=[^,|"])"++|[^"\r\n])*+)(\r\n?|\n)'
)
_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def write_csv(df: DataFrame, path: str, sep: str = COMMA, header: bool = True) -> None:
    """Write CSV files to a new directory. All strings round-trip, except that empty strings are read back as null."""
    df.write.options(**CSV_WRITE_OPTIONS).csv(path, sep=sep, header=header)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = COMMA,
    header: bool = True,
) -> DataFrame:
    """Read CSV files with the same columns, allowing multi-line fields and per-file line endings.

    ``schema`` is applied by position. Without it, all columns are strings and a mismatched header is an error.
    """
    if header:
        return _scan_csv(
            spark, path, schema, sep, header=True, enforceSchema=schema is not None
        )
    # Spark auto-detects the line separator from a file's first line break, even if it is inside a quoted field.
    files_by_line_sep = defaultdict(list)
    for file, _, line_sep in _read_first_records(spark, [path]):
        files_by_line_sep[line_sep].append(file)
    dfs = [
        _scan_csv(spark, files, schema, sep, lineSep=line_sep)
        for line_sep, files in files_by_line_sep.items()
    ]
    return reduce(_union_by_name, dfs) if dfs else _scan_csv(spark, path, schema, sep)


def read_csv_inferred(
    spark: SparkSession, path: str, text_columns: int = 0
) -> DataFrame:
    """Read CSV with a header and multi-line fields, inferring the schema in a separate pass.

    The first ``text_columns`` columns stay strings even if they look numeric, so ``01`` and ``1`` remain distinct.
    """
    inferred = _scan_csv(spark, path, None, COMMA, header=True, inferSchema=True).schema
    return read_csv(
        spark,
        path,
        StructType(
            [
                *_build_string_schema(inferred.names[:text_columns]),
                *inferred[text_columns:],
            ]
        ),
    )


def read_csv_by_name(
    spark: SparkSession, paths: Sequence[str], sep: str = COMMA
) -> DataFrame:
    """Union CSV files with different headers by column name, filling missing columns with null.

    Spark would apply the first file's header to every file. Instead, headers are extracted on the executors and the
    files are read in one scan per distinct header, regardless of the file count.
    """
    files_by_header = defaultdict(list)
    for file, record, _ in _read_first_records(spark, paths):
        files_by_header[record].append(file)
    file_groups = [
        (_parse_column_names(record, sep), files)
        for record, files in files_by_header.items()
        if record
    ]
    if not file_groups:
        raise FileNotFoundError(f"no CSV file with a header in {list(paths)}")
    return reduce(
        _union_by_name,
        [
            _scan_csv(spark, files, _build_string_schema(names), sep, header=True)
            for names, files in file_groups
        ],
    )


def _scan_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None,
    sep: str,
    **options,
) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        paths, schema=schema, sep=sep, **options
    )


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _parse_column_names(header: str, sep: str) -> list[str]:
    """Parse a header into column names. Unnamed columns, such as a saved index, get pandas-style names."""
    names = next(csv.reader(io.StringIO(header), delimiter=sep))
    return [name or f"Unnamed: {index}" for index, name in enumerate(names)]


def _read_first_records(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[str, str, str]]:
    """Return (glob-escaped path, complete first record, line ending) for each non-empty file, sorted by path."""

    def read_first_splits(path: str) -> DataFrame:
        # Spark uses a streaming sink's metadata log to skip files from failed batches only when given a single path.
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        first_splits_df = lines_df.where(col("_metadata.file_block_start") == 0)
        return first_splits_df.select(
            col("_metadata.file_path").alias("file"), col("value").cast("binary")
        )

    lines_df = reduce(DataFrame.union, map(read_first_splits, paths))
    first_records = lines_df.mapInArrow(
        _find_first_records, "file string, record string, line_end string"
    ).collect()
    return sorted(
        {
            (storage.escape_glob(unquote(file)), record, line_sep)
            for file, record, line_sep in first_records
        }
    )


def _find_first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers, matches = defaultdict(bytearray), {}
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        run_ends = file_runs.run_ends.to_pylist()
        for file, start, end in zip(
            file_runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            for line in map(pa.BinaryScalar.as_py, batch["value"][start:end]):
                if matches.get(file):
                    break
                is_first_line = not buffers[file]
                buffers[file] += (
                    (line + b"\n").lstrip(b"\r\n") if is_first_line else line + b"\n"
                )
                # A multi-line record can only end on a line that contains a closing quote.
                if is_first_line or b'"' in line:
                    matches[file] = _FIRST_RECORD_PATTERN.match(buffers[file])
    for file, match in matches.items():
        record, line_sep = (
            match.groups() if match else (buffers[file].partition(b"\n")[0], b"\n")
        )
        yield pa.record_batch(
            {
                "file": [file],
                "record": [record.decode(errors="replace")],
                "line_end": [line_sep.decode()],
            }
        )


def write_link_list(links_df: DataFrame, path: str) -> None:
    """Write the ``url`` column to a new directory as text, one link per line, keeping duplicates."""
    links_df.select("url").write.text(path)


def read_link_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a list written by ``write_link_list``."""
    return spark.read.text(path).select(col("value").alias("url"))
