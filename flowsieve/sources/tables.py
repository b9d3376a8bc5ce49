"""Table abstractions for reading, appending and overwriting stored data."""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, lit, sha2, to_date, xxhash64
from pyspark.sql.types import StructType

from flowsieve.operators.cleaning import conform_to_schema
from flowsieve.operators.row_ids import with_new_row_ids
from flowsieve.sources import folders


class Table(Protocol):
    """Common interface for tables backed by Parquet files or a database."""

    spark: SparkSession

    def read(self) -> DataFrame: ...

    def read_with_row_ids(self) -> DataFrame:
        """Read all rows with a ``row_id`` that is stable across scans of the result."""

    def append(self, df: DataFrame) -> None:
        """Append rows, assigning unused IDs if the table has a ``row_id`` and ``df`` does not."""

    def replace(self, df: DataFrame) -> None:
        """Overwrite the data and schema, keeping the old rows if the new ones cannot be written."""


def _create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select(), schema)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, optionally partitioned by the ``partition_by`` column."""

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def read(self) -> DataFrame:
        return self.spark.read.parquet(folders.literal_path(self.path))

    def read_as(self, schema: StructType) -> DataFrame:
        """Read with an explicit schema. Return an empty DataFrame if the table does not exist."""
        if not folders.exists(self.spark, self.path):
            return _create_empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(folders.literal_path(self.path))
        return df.to(schema.toNullable())

    def read_with_row_ids(self) -> DataFrame:
        """Read the table, deriving ``row_id`` from the file path and row index if it is absent."""
        df = self.read()
        if "row_id" in df.columns:
            return df
        return df.withColumn(
            "row_id", xxhash64("_metadata.file_path", "_metadata.row_index")
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        _create_empty_dataframe(self.spark, schema).write.mode("ignore").parquet(
            self.path
        )

    def append(self, df: DataFrame) -> None:
        self._writer(self._with_new_row_ids(df)).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite via a staging directory, since Spark deletes existing data before writing."""
        if not folders.exists(self.spark, self.path):
            self._overwrite(df, "static")
            return
        with folders.staging_folder(self.spark, beside=self.path) as staging_dir:
            self._writer(df).parquet(staging_dir)
            self._overwrite(df.limit(0), "static")
            folders.move_contents(self.spark, staging_dir, self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._overwrite(self._with_new_row_ids(df), "dynamic")

    def _with_new_row_ids(self, df: DataFrame) -> DataFrame:
        if "row_id" in df.columns or not folders.has_data(self.spark, self.path):
            return df
        return with_new_row_ids(df, self.read())

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
        )
        writer.parquet(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partition_by is None:
            return df.write
        # Rebalance to avoid small files and to split skewed partitions across tasks.
        return df.hint("rebalance", self.partition_by).write.partitionBy(
            self.partition_by
        )


@dataclass(frozen=True)
class DatePartitionedFlows(ParquetTable):
    """Flows partitioned by ``flow_date``, so each day can be read or overwritten independently."""

    partition_by: str = "flow_date"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.withColumn("flow_date", to_date("timestamp")))


@dataclass(frozen=True)
class FlowsByFile(ParquetTable):
    """Flows with one partition per ``source_file``, which makes file loads idempotent.

    The partition key is a hash of the file name. The name itself could be too long, differ from
    another only in case, or be inferred as a number on read.
    """

    partition_by: str = "file_key"

    def read(self) -> DataFrame:
        return super().read().drop(self.partition_by)

    def create(self, schema: StructType) -> None:
        if not folders.exists(self.spark, self.path):
            _create_empty_dataframe(self.spark, schema).write.parquet(
                self._folder_of(None)
            )

    def replace_files(self, df: DataFrame, emptied: Iterable[str] = ()) -> None:
        """Overwrite the partitions of files in ``df``; truncate those of files in ``emptied``."""
        df = self._with_new_row_ids(df)
        self.replace_partitions(df)
        for file_name in emptied:
            if folders.exists(self.spark, self._folder_of(file_name)):
                ParquetTable(self.spark, self._folder_of(file_name)).replace(
                    df.limit(0)
                )

    def _folder_of(self, file_name: str | None) -> str:
        digest = (
            "" if file_name is None else hashlib.sha224(file_name.encode()).hexdigest()
        )
        return f"{self.path}/{self.partition_by}=file{digest}"

    def _key(self) -> Column:
        return concat_ws("", lit("file"), sha2("source_file", 224))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(df.withColumn(self.partition_by, self._key()))


def open_parquet_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table at ``path``, detecting its partitioning. New tables are unpartitioned."""
    for table_cls in (FlowsByFile, DatePartitionedFlows):
        if folders.has_entry(spark, path, prefix=f"{table_cls.partition_by}="):
            return table_cls(spark, path)
    return ParquetTable(spark, path)
