"""Read incoming files in size-limited micro-batches."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Per-core size limit for a micro-batch, which always includes at least one file. Remaining files go to later batches.
BYTES_PER_CORE = 512 << 20


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a backlog in size-limited micro-batches, each committed separately."""
    return spark.readStream.option(
        "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
