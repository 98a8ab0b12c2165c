"""The transaction topic, read as a batch or as a stream.

Messages are Kafka-shaped records (topic, partition, offset, timestamp, key,
value).  On a cluster with the Kafka connector the stream comes from the
broker; otherwise it comes from Parquet files of such records landed in a
folder, which gives the same columns and the same checkpointed, exactly-once
file-source semantics.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierlake.plans.fs import is_folder
from tierlake.schemas import TOPIC_MESSAGE
from tierlake.session import table_path


def read_messages(spark: SparkSession, folder: str, name: str = "tx_messages",
                  spread: bool = False) -> DataFrame:
    """All messages of the topic as a batch DataFrame.

    Payload parsing is the costliest step of the pipeline and runs per scan
    task.  ``spread`` is for a topic that arrives in fewer file splits than the
    cluster has cores: its messages are dealt out before they are parsed.
    """
    scan = spark.read.parquet(table_path(folder, name)).select(*TOPIC_MESSAGE.names)
    return spread_narrow_scan(scan) if spread else scan


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin a scan with fewer partitions than the session's default parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def message_file_stream(spark: SparkSession, folder: str, glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message records from Parquet files landed in ``folder``.

    Files already present are read first (the earliest offsets); files landed
    later are picked up by later runs of the same checkpointed query.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_message_stream(spark: SparkSession, folder: str, name: str = "tx_messages") -> DataFrame:
    """Stream the messages of a source table stored as ``<folder>/<name>.parquet``.

    The table is a single file or, as large ones are, a folder of part files.
    """
    path = table_path(folder, name)
    if is_folder(spark, path):
        return message_file_stream(spark, path)
    return message_file_stream(spark, folder, glob=f"{name}.parquet")


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka brokers; reading it needs Spark's Kafka connector on the classpath.

    ``starting_offsets`` counts only for a query without a checkpoint: ``earliest``,
    ``latest`` or an offset per partition as JSON.  ``options`` are passed on to the
    connector, such as ``maxOffsetsPerTrigger`` or, with the prefix ``kafka.``, the
    client's security settings.
    """

    servers: str
    topic: str
    starting_offsets: str = "earliest"
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        given = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic,
                 "startingOffsets": self.starting_offsets}
        if repeated := given.keys() & self.options:
            raise ValueError(f"set {', '.join(sorted(repeated))} by name, not as an option")
        return given | self.options

    def stream(self, spark: SparkSession) -> DataFrame:
        """New messages of the topic, for a checkpointed query."""
        return spark.readStream.format("kafka").options(**self.reader_options()).load() \
            .select(*TOPIC_MESSAGE.names)

    def batch(self, spark: SparkSession, ending_offsets: str = "latest") -> DataFrame:
        """Messages between the starting and the ending offsets, for instance to replay a span."""
        return spark.read.format("kafka").options(**self.reader_options(), endingOffsets=ending_offsets).load() \
            .select(*TOPIC_MESSAGE.names)
