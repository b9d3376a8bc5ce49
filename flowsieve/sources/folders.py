"""File and directory utilities for any Hadoop file system configured in the session."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import NamedTuple

import pyarrow.fs
from pyspark.sql import Row, SparkSession

from flowsieve.runtime import create_local_dataframe

MAX_CONCURRENT_FILES = 16


class FileEntry(NamedTuple):
    """File metadata from a directory listing. ``modified`` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def literal_path(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_entry(spark: SparkSession, directory: str, prefix: str) -> bool:
    """Check whether a directory contains an entry whose name starts with ``prefix``."""
    fs, pattern = _get_filesystem_and_path(
        spark, literal_path(f"{directory}/{prefix}") + "*"
    )
    return bool(fs.globStatus(pattern))


def has_data(spark: SparkSession, directory: str) -> bool:
    """Check whether a directory contains any entries that are not hidden from Spark scans."""
    fs, pattern = _get_filesystem_and_path(spark, literal_path(directory) + "/[!._]*")
    return bool(fs.globStatus(pattern))


def list_files(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List files non-recursively, sorted by name. Unlike Spark scans, this includes empty files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return sorted(
        FileEntry(
            status.getPath().getName(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Read only the first line of each file, as Spark's text reader would return it."""
    hadoop = spark._jvm.org.apache.hadoop
    path_cls = hadoop.fs.Path
    reader_cls = hadoop.util.LineReader
    text_cls = hadoop.io.Text
    conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_first_line(path: str) -> str:
        hadoop_path, line = path_cls(path), text_cls()
        with closing(
            reader_cls(hadoop_path.getFileSystem(conf).open(hadoop_path), b"\n")
        ) as reader:
            reader.readLine(line)
        return line.toString()

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(read_first_line, paths))


def copy_files(spark: SparkSession, path_mapping: Mapping[str, str]) -> None:
    """Copy each source to its destination on the executors. Names may contain any characters."""

    def to_uri(path: str) -> str:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def copy_file(row: Row) -> None:
        pyarrow.fs.copy_files(row.source, row.destination)

    uri_pairs = [tuple(map(to_uri, pair)) for pair in path_mapping.items()]
    if uri_pairs:
        create_local_dataframe(
            spark, uri_pairs, "source string, destination string"
        ).foreach(copy_file)


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``beside`` and delete it on exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, beside)
    parent_dir = fs.makeQualified(hadoop_path).getParent().toString()
    path = f"{parent_dir}/.staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs.delete(_get_filesystem_and_path(spark, path)[1], True)


def move_contents(spark: SparkSession, source: str, destination: str) -> None:
    """Move Spark output files and subdirectories to ``destination``, skipping ``_SUCCESS``."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    for status in fs.listStatus(source_path):
        name = status.getPath().getName()
        destination_path = spark._jvm.org.apache.hadoop.fs.Path(f"{destination}/{name}")
        if name != "_SUCCESS" and not fs.rename(status.getPath(), destination_path):
            raise OSError(f"Could not move {name} into {destination}")
