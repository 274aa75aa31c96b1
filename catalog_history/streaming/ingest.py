"""Incremental ingestion with Structured Streaming.

Landed rows are read as a file stream and handled in ``foreachBatch``. Each
micro-batch is written to partitions of its own with dynamic partition
overwrite, so a batch that is replayed after a failure replaces what it wrote
before. Results are then recomputed for exactly the runs the batch touched,
from all rows landed for those runs, so a page that lands days late corrects
what was published for its run instead of adding to it. Progress is kept in
the stream's checkpoint; stopping and restarting at any point gives the same
final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.operators.dimension import merge_history
from catalog_history.operators.facts import rekey_facts
from catalog_history.operators.snapshot import FACT_SOURCE_COLUMNS, PAGE_SLOT
from catalog_history.plans import loads
from catalog_history.schemas import FACT, FACT_COLUMNS, TRACKED
from catalog_history.sources import pages as pageops
from catalog_history.sources.warehouse import Warehouse


#: What facts and dimension are made of; the longer lists of a listing, such as its offers, are not kept twice.
LISTING_COLUMNS = (*PAGE_SLOT, "id", *FACT_SOURCE_COLUMNS, "original_price", "availability", "visible_impression_info")


def folder_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


class Landing:
    """Rows kept from a stream, partitioned by ``by`` columns and, if replays can repeat them, by micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, *by: str):
        self.spark, self.path, self.schema, self.by = spark, path, schema, by

    def put(self, rows: DataFrame, **values: int) -> None:
        """Write rows; what their partitions held before is replaced."""
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema]).withColumns({k: F.lit(v) for k, v in values.items()})
        if self.by:
            # A task sorts its rows by partition. Adaptive execution bounds what it gets, however large the files read are.
            rows = rows.hint("rebalance", *self.by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*self.by, *values).parquet(self.path)

    def rows(self) -> DataFrame:
        if not folder_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the table ``<tables_dir>/<name>.parquet``.

    The table may be one file or a folder that files keep landing in; each
    new file is picked up once. ``max_files_per_trigger`` bounds a micro-batch.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available, then stop; progress is kept in ``checkpoint``."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _touched_runs(batch: DataFrame) -> list[int]:
    # One value per crawl run present in the micro-batch: a short list.
    return sorted(r[0] for r in batch.select("run_epoch").distinct().collect())


def streaming_fact_append(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    runs: DataFrame,
    allowlist: DataFrame,
    dim: DataFrame,
) -> DataFrame:
    """Daily facts from listings read as a stream, once per product and run, re-keyed to ``dim``."""
    stream = table_stream(spark, tables_dir, "listings").select(*LISTING_COLUMNS)
    landed = Landing(spark, f"{root}/landed", stream.schema, "run_epoch")
    facts = Landing(spark, f"{root}/facts", T.StructType([T.StructField("run_epoch", T.LongType()), *FACT]), "run_epoch")

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.put(batch, batch_id=batch_id)
        touched = _touched_runs(batch)
        daily = loads.runs_of_flow(runs, "daily").where(F.col("run_epoch").isin(touched))
        facts.put(loads.run_facts(landed.rows().where(F.col("run_epoch").isin(touched)), daily, allowlist))

    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    return rekey_facts(facts.rows().select(*FACT_COLUMNS), dim)


def incremental_ingest(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    runs: DataFrame,
    allowlist: DataFrame,
    fixes: DataFrame,
    stored_dim: DataFrame,
    stored_facts: DataFrame,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Keep dimension and facts current from listings read as a stream.

    Daily runs add facts. The observations of refresh runs are kept, reduced to
    one row per product and run, and merged into ``stored_dim`` in epoch order,
    so a run that lands late takes its place among the others. Stored facts are
    re-keyed after every micro-batch. Returns ``(dimension, facts)``.
    """
    stream = table_stream(spark, tables_dir, "listings", max_files_per_trigger).select(*LISTING_COLUMNS)
    landed = Landing(spark, f"{root}/landed", stream.schema, "run_epoch")
    observed = Landing(
        spark, f"{root}/observed",
        T.StructType([stream.schema["run_epoch"], T.StructField("product_id", T.LongType()), *[stored_dim.schema[c] for c in TRACKED]]), "run_epoch")
    wh = Warehouse(spark, f"{root}/warehouse")
    if not folder_exists(spark, f"{root}/checkpoint"):
        # Nothing has been read yet, so a first start that stopped here begins again.
        wh.write_dimension(stored_dim)
        wh.write_facts(stored_facts)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.put(batch, batch_id=batch_id)
        touched = _touched_runs(batch)
        rows = landed.rows().where(F.col("run_epoch").isin(touched))
        of_flow = lambda flow: loads.runs_of_flow(runs, flow).where(F.col("run_epoch").isin(touched))
        kept = stored_facts.where(F.substring_index("snapshot_key", "_", -1).isin([str(r) for r in touched])).select(*FACT_COLUMNS)
        new = loads.run_facts(rows, of_flow("daily"), allowlist).select(*FACT_COLUMNS)
        wh.write_facts(kept.unionByName(new.join(kept.select("snapshot_key"), "snapshot_key", "left_anti")))
        if not of_flow("scd2_refresh").isEmpty():
            observed.put(loads.stage_refresh(rows, of_flow("scd2_refresh"), allowlist, fixes))
            wh.write_dimension(merge_history(stored_dim, observed.rows()))
        wh.rekey_facts()

    run_until_caught_up(stream, handle, f"{root}/checkpoint")
    return wh.dimension(), wh.facts()


def streaming_page_validation(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate and flatten landed pages as they arrive; each page key is handled once.

    The stream's state store remembers the page keys, so a page that lands again,
    also after a restart, is dropped before it is parsed. With very many pages, set
    Spark's RocksDB state store. Returns ``(rows, quarantine)``.
    """
    stream = table_stream(spark, tables_dir, "listing_pages")
    rows = Landing(spark, f"{root}/rows", pageops.FLAT_PAGE_ROW)
    columns = ("page_key", "run_epoch", "page_cursor", "reason", "body")
    fields = {f.name: f for f in stream.schema} | {"reason": T.StructField("reason", T.StringType())}
    quarantine = Landing(spark, f"{root}/quarantine", T.StructType([fields[c] for c in columns]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = pageops.check_pages(batch).persist()
        rows.put(pageops.flatten_elements(pageops.explode_elements(checked)), batch_id=batch_id)
        quarantine.put(checked.where(~F.col("is_valid")), batch_id=batch_id)
        checked.unpersist()

    run_until_caught_up(stream.dropDuplicates(["page_key"]), handle, f"{root}/checkpoint")
    return rows.rows(), quarantine.rows()
