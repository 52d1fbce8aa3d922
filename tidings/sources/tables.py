"""Readers for the Parquet tables the jobs run on.

Every job takes the folder holding the tables as an argument; a table named
``t`` is read from ``<folder>/t.parquet``.  Only the columns a job selects are
read (Catalyst prunes the scan), and filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("track", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

LABEL_LINES_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def file_system_of(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(base_dir, name))


#: A micro-batch takes files of about this many bytes.
BATCH_BYTES = 256 << 20


def _stream_reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    """A reader whose batches follow the bytes of the files, so many small files don't make many batches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one table.

    A table stored as a folder of part files is watched for new ones, which
    become new micro-batches; a single file is a stream that ends with it.
    """
    reader = _stream_reader(spark, schema, max_files_per_trigger)
    path = table_path(base_dir, name)
    file_system, hadoop_path = file_system_of(spark, path)
    if file_system.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    # a stream watches folders only, so a single file is picked out of the folder it lies in
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file landing in ``folder``."""
    return _stream_reader(spark, schema, max_files_per_trigger).parquet(folder)
