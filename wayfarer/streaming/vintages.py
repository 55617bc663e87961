"""Streaming maintenance of current cell values and of the panel.

The observation log is read as a file stream. Redelivered messages are dropped
by Spark's stateful ``dropDuplicates`` on ``msg_id``, without a watermark: a
revision counts however late it arrives. That state grows with the log, so
large logs keep it in the RocksDB state store.

Current cell values are a streaming aggregation per (economy, series, year):
the greatest vintage struct by (released_at, landed_at, msg_id) and the
number of messages. Spark keeps these aggregates in its checkpointed state
store and, in update mode, hands each micro-batch only the cells it changed,
with their new totals. Both totals only grow, so an older vintage arriving
late never replaces a newer one, and the current table is the maximum over
all changes written so far.

Each micro-batch writes its changed cells to a ``batch=<id>`` folder of a plain
partitioned table, replacing a partial earlier attempt, so a replayed batch
writes the same rows and restarts neither lose nor double count anything. Economies are
dealt out in buckets by a hash of their code. A new vintage moves its economy's
means, so any of its years may change: the panel stream fills the cells of the
buckets that a batch touched anew and replaces their partitions of the panel
table. Rows whose period gives no usable year go to a quarantine folder
through a second query with Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wayfarer.config import FIRST_YEAR, LAST_YEAR, OBSERVATION_SCHEMA, PANEL_SERIES
from wayfarer.operators.impute import mutual_impute
from wayfarer.operators.vintages import vintage_struct, with_year
from wayfarer.plans.panel import publish_filled

_WINNER = StructType(
    [
        StructField("released_at", TimestampType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("msg_id", LongType(), True),
        StructField("value", DoubleType(), True),
    ]
)

CELL_CHANGE_SCHEMA = StructType(
    [
        StructField("economy", StringType(), True),
        StructField("series", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("w", _WINNER, True),
        StructField("vintages", LongType(), True),
        StructField("batch", LongType(), True),
        StructField("bucket", IntegerType(), True),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType(), True),
        StructField("economy", StringType(), True),
        StructField("series", StringType(), True),
        StructField("period", StringType(), True),
        StructField("value", DoubleType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("reason", StringType(), True),
    ]
)

_CELL_KEYS = ["economy", "series", "year"]


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What was written to ``path`` so far: an empty table before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The observation log at ``path`` (a Parquet file or folder) as a stream, redeliveries included."""
    files = spark.read.schema(OBSERVATION_SCHEMA).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(OBSERVATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def cell_updates(
    log: DataFrame,
    series: list[str] | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
) -> DataFrame:
    """Per cell: the greatest vintage and the message count, optionally for some series and years.

    On a stream this is a stateful aggregation (run it in update mode); on a
    static table it is the latest-vintage table itself. Partial aggregation
    before the shuffle keeps hot economies spread out.
    """
    rows = with_year(log).where(F.col("year").isNotNull())
    if series is not None:
        rows = rows.where(F.col("series").isin(series))
    if first_year is not None:
        rows = rows.where(F.col("year").between(first_year, last_year))
    return rows.groupBy(*_CELL_KEYS).agg(
        F.max(vintage_struct()).alias("w"), F.count(F.lit(1)).alias("vintages")
    )


def quarantine_rows(log: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Rows whose period does not read (``unparsed``) or lies outside the range (``out_of_range``)."""
    y = F.col("year")
    reason = F.when(y.isNull(), F.lit("unparsed"))
    if first_year is not None:
        reason = reason.when(~y.between(first_year, last_year), F.lit("out_of_range"))
    return with_year(log).select(
        "msg_id", "economy", "series", "period", "value", "landed_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def cells_view(changes: DataFrame) -> DataFrame:
    """Current cells from their changes: totals only grow, so the maximum is the latest."""
    latest = changes.groupBy(*_CELL_KEYS).agg(F.max("w").alias("w"), F.max("vintages").alias("vintages"))
    return latest.select(
        *_CELL_KEYS,
        F.col("w.value").alias("value"),
        F.col("w.released_at").alias("released_at"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.msg_id").alias("msg_id"),
        "vintages",
    )


class CellStream:
    """foreachBatch handler keeping the current cell table (every series, any year).

    ``buckets`` is how many parts the economies are dealt out in; it must stay the same for a ``root``.
    """

    first_year: int | None = None
    last_year: int | None = None
    series: list[str] | None = None

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    @property
    def quarantine_root(self) -> str:
        return f"{self.root}/quarantine"

    def updates(self, log: DataFrame) -> DataFrame:
        return cell_updates(log, self.series, self.first_year, self.last_year)

    def _write(self, rows: DataFrame, path: str, replace: str) -> None:
        """Write rows by bucket; ``replace`` the whole folder (static) or only the buckets with rows (dynamic)."""
        bucket = F.pmod(F.xxhash64("economy"), F.lit(self.buckets)).cast("int")
        writer = rows.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
        writer.option("partitionOverwriteMode", replace).partitionBy("bucket").parquet(path)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self._write(updates, f"{self.root}/cells/batch={batch_id}", "static")

    def changes(self) -> DataFrame:
        """The changed cells of every batch."""
        return read_written(self.spark, f"{self.root}/cells", CELL_CHANGE_SCHEMA)

    def current(self) -> DataFrame:
        return cells_view(self.changes())

    def quarantined(self) -> DataFrame:
        return read_written(self.spark, self.quarantine_root, QUARANTINE_SCHEMA)


class PanelStream(CellStream):
    """foreachBatch handler keeping panel cells and the panel itself current.

    The panel table holds every economy and year of the log, with arrivals and receipts filled.
    Ratios, names and income classes are attached when the panel is read, and rows without any value or
    class are left out there, so an economy that loses its class disappears at once,
    without new log rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        economies: DataFrame,
        first_year: int = FIRST_YEAR,
        last_year: int = LAST_YEAR,
        series: dict[str, str] | None = None,
        buckets: int = 16,
    ):
        super().__init__(spark, root, buckets)
        self.series_names = series or PANEL_SERIES
        self.series = list(self.series_names)
        self.first_year, self.last_year = first_year, last_year
        self.economies = economies

    def _wide(self, cells: DataFrame) -> DataFrame:
        return cells.groupBy("economy", "year").agg(
            *[
                F.max(F.when(F.col("series") == code, F.col("value"))).alias(name)
                for code, name in self.series_names.items()
            ]
        )

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        super().__call__(updates, batch_id)
        changes = self.changes()
        touched = [r.bucket for r in changes.where(F.col("batch") == batch_id).select("bucket").distinct().collect()]
        cells = cells_view(changes.where(F.col("bucket").isin(touched)))
        self._write(mutual_impute(self._wide(cells)), f"{self.root}/panel", "dynamic")

    def current(self) -> DataFrame:
        measures = [StructField(name, DoubleType(), True) for name in self.series_names.values()]
        keys = [StructField("economy", StringType(), True), StructField("year", IntegerType(), True)]
        return publish_filled(read_written(self.spark, f"{self.root}/panel", StructType(keys + measures)), self.economies)


def run_stream(
    log_stream: DataFrame,
    handler: CellStream,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> list:
    """Start the cell query and the quarantine query; returns both StreamingQuery objects.

    ``available_now`` processes what is there and stops (scheduled refresh);
    otherwise the queries keep running with ``processing_time`` triggers.
    """

    def trigger(writer):
        if available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=processing_time) if processing_time else writer

    cells = trigger(
        handler.updates(log_stream.dropDuplicates(["msg_id"]))
        .writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", f"{checkpoint}/cells")
    ).start()
    bad = trigger(
        quarantine_rows(log_stream, handler.first_year, handler.last_year)
        .dropDuplicates(["msg_id"])
        .writeStream.format("parquet")
        .option("path", handler.quarantine_root)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
    ).start()
    return [cells, bad]


def await_all(queries: list) -> None:
    for q in queries:
        q.awaitTermination()
