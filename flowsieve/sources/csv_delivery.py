"""Read a delivery of raw CSV files into DataFrames of file metadata and data lines."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    transform,
    url_decode,
    when,
    xxhash64,
)

from flowsieve.functions.arrays import string_array_literal
from flowsieve.functions.csv_text import split_fields, strip_line_ending
from flowsieve.functions.names import clean_column_name
from flowsieve.operators.joins import join_lookup
from flowsieve.runtime import (
    new_scratch_path,
    create_local_dataframe,
    ensure_min_partitions,
)
from flowsieve.sources.folders import (
    FileEntry,
    copy_files,
    read_first_lines,
    list_files,
    literal_path,
)

CSV_SUFFIX = ".csv"
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvDelivery:
    """A batch of raw, unparsed CSV files.

    ``files`` has ``file_id``, ``file_path`` and ``header_line``, which is null for empty files.
    ``lines`` has ``file_id`` and the ``line_text`` of every non-empty line after a header.
    Lines are never grouped by file, so a large file can be split across tasks.
    """

    files: DataFrame
    lines: DataFrame
    file_count: int

    def headers(self) -> DataFrame:
        """Return the cleaned ``column_names`` of each eligible CSV file that has a header."""
        header = regexp_replace("header_line", rf"^{BYTE_ORDER_MARK}|\r\z", "")
        names = transform(split_fields(header), lambda field: clean_column_name(field))
        is_loadable = is_csv_file(col("file_path")) & col("header_line").isNotNull()
        return self.files.filter(is_loadable).select(
            "file_id", "file_path", names.alias("column_names")
        )

    def lines_with_layout(self, columns: Sequence[str]) -> DataFrame:
        """Return eligible files' lines with the header ``width`` and zero-based ``positions`` of
        ``columns``. Missing columns get -1, and duplicate names resolve to the first occurrence.
        """
        positions = transform(
            string_array_literal(columns),
            lambda name: array_position("column_names", name) - 1,
        )
        layouts = self.headers().select(
            "file_id",
            "file_path",
            size("column_names").alias("width"),
            positions.cast("array<int>").alias("positions"),
        )
        return self.attach(layouts, self.lines)

    def attach(self, file_metadata: DataFrame, rows: DataFrame) -> DataFrame:
        """Join a narrow lookup table with one row per file to line-level ``rows``."""
        row_id = monotonically_increasing_id()
        return join_lookup(
            rows, file_metadata, "file_id", self.file_count, spread_by=row_id
        )


def is_csv_file(file_path: Column) -> Column:
    """Check whether a drop folder path is eligible: top-level, with a lowercase ``.csv`` suffix."""
    return file_path.endswith(CSV_SUFFIX) & ~file_path.contains("/")


def list_csv_files(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List the eligible CSV files in a drop folder, sorted by name."""
    return [
        entry
        for entry in list_files(spark, directory)
        if entry.name.endswith(CSV_SUFFIX)
    ]


def _decoded_file_name() -> Column:
    """Decode each row's source file name, which Spark reports percent-encoded."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def _extract_data_lines(lines: DataFrame) -> DataFrame:
    line_text = col("line_text")
    return lines.filter(~line_text.isin("", "\r")).select(
        "file_id", strip_line_ending(line_text).alias("line_text")
    )


def delivery_from_tables(files: DataFrame, lines: DataFrame) -> CsvDelivery:
    """Build a delivery from stored tables of files and lines."""
    files = files.select("file_id", "file_path", "header_line")
    return CsvDelivery(
        files, ensure_min_partitions(_extract_data_lines(lines)), files.count()
    )


def _is_hidden(name: str) -> bool:
    """Check for names that Spark skips (leading ``_`` or ``.``) or Hadoop rejects (colons)."""
    return name.startswith(("_", ".")) or ":" in name


def _prepare_readable_paths(
    spark: SparkSession, directory: str, names: Sequence[str]
) -> dict[str, str]:
    """Map file names to readable paths, copying files with unsupported names to scratch paths."""
    scratch_paths = {
        name: new_scratch_path(spark, "renamed") for name in names if _is_hidden(name)
    }
    copy_files(
        spark, {f"{directory}/{name}": path for name, path in scratch_paths.items()}
    )
    return {name: scratch_paths.get(name, f"{directory}/{name}") for name in names}


def _read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    if not paths:
        return create_local_dataframe(
            spark, [], "file_id string, line_text string, first_split boolean"
        )
    return spark.read.text([*map(literal_path, paths)], lineSep="\n").select(
        _decoded_file_name().alias("file_id"),
        col("value").alias("line_text"),
        (col("_metadata.file_block_start") == 0).alias("first_split"),
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file's first split. Repeated headers are treated as data."""

    @arrow_udf("boolean")
    def is_data_line(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = [0]
        for batch in batches:
            file_hashes = np.r_[previous_hash, batch]
            yield pa.array(
                (file_hashes[1:] == 0) | (file_hashes[1:] == file_hashes[:-1])
            )
            previous_hash = file_hashes[-1:]

    # Only one integer per line is sent to Python. The UDF depends on row order, so it is marked
    # nondeterministic to prevent later filters from being pushed down past it.
    first_split_hash = when(col("first_split"), xxhash64("file_id")).otherwise(0)
    return lines.filter(is_data_line.asNondeterministic()(first_split_hash))


def read_delivery(
    spark: SparkSession, directory: str, entries: Sequence[FileEntry]
) -> CsvDelivery:
    """Read the given files as splittable text in a single scan, regardless of column layout."""
    paths = _prepare_readable_paths(
        spark, directory, [entry.name for entry in entries if entry.size > 0]
    )
    headers = dict(zip(paths, read_first_lines(spark, list(paths.values()))))
    file_rows = [
        (paths.get(name, name).rpartition("/")[2], name, headers.get(name))
        for name, *_ in entries
    ]
    files = create_local_dataframe(
        spark, file_rows, "file_id string, file_path string, header_line string"
    )
    raw_lines = _read_text_lines(spark, list(paths.values()))
    return CsvDelivery(
        files, _extract_data_lines(_drop_header_lines(raw_lines)), len(file_rows)
    )


def read_folder(spark: SparkSession, directory: str) -> CsvDelivery:
    """Read all eligible CSV files in a drop folder."""
    return read_delivery(spark, directory, list_csv_files(spark, directory))
