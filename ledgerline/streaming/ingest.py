"""Continuous load of landing arrivals with Structured Streaming.

Landing rows are read as a file stream with a fixed schema; every micro-batch
runs the whole batch load (``Loader``) through ``foreachBatch``.  Dedup state
is the warehouse itself (ledger and facts), so it never expires and survives
restarts.  The stream's checkpoint makes a restarted query replay an
unfinished micro-batch; the load records ``<stream>:<batch id>`` with its
commit, so a replay of a finished micro-batch writes nothing twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.ingest import Loader
from ledgerline.plans.objects import load_copy
from ledgerline.plans.warehouse import Warehouse
from ledgerline.schemas import LANDING, NOTICES
from ledgerline.sources.notices import arrival_events
from ledgerline.sources.object_stream import FORMAT, LandedObjectSource


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int = None):
    """A Parquet file stream over a folder, whatever its name, or over one file
    given by its path (read as the folder filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rsplit("/", 1)[1] == name:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def start_ingest_stream(spark: SparkSession, wh: Warehouse, landing_path: str, catalog: DataFrame,
                        name: str = "landing", max_files_per_trigger: int = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start loading the Parquet landing rows found under ``landing_path``.

    After each micro-batch the indicators and summaries are refreshed, so the
    stored marts always reflect every committed micro-batch.
    """
    stream = _file_stream(spark, LANDING, landing_path, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        Loader(wh, batch, catalog, epoch=f"{name}:{batch_id}").run()

    writer = stream.writeStream.foreachBatch(load).option(
        "checkpointLocation", wh.path("_streams", name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_object_stream(spark: SparkSession, wh: Warehouse, root: str, catalog: DataFrame, name: str = "objects",
                        scheme: str = "s3a://", available_now: bool = True) -> StreamingQuery:
    """Start loading the objects put under ``root``, each put once, whatever the object's name.

    A micro-batch's objects are copied to a table of the warehouse first, so all steps
    of its load see the same bytes when objects are replaced meanwhile.
    """
    spark.dataSource.register(LandedObjectSource)
    stream = (spark.readStream.format(FORMAT).option("root", root).option("scheme", scheme)
              .option("log", wh.path("_streams", f"{name}-listed")).load())

    def load(batch: DataFrame, batch_id: int) -> None:
        epoch = f"{name}:{batch_id}"
        if epoch not in wh.committed_epochs():
            load_copy(wh, batch, catalog, epoch=epoch)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", wh.path("_streams", name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_notice_stream(spark: SparkSession, notices_path: str, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Flatten notification bodies continuously into a Parquet sink."""
    stream = _file_stream(spark, NOTICES, notices_path)
    writer = arrival_events(stream).writeStream.format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
