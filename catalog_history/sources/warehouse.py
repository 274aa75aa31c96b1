"""The stored warehouse: partitioned, bucketed Spark tables below one shared folder.

* ``dim_product`` holds the product versions, partitioned by ``part``;
* ``fact_sales`` holds the facts, partitioned by ``batch`` (the run epoch in
  the key) and ``part``;
* ``staging_dim_product`` holds the latest staged snapshot.

``part`` is the bucket of the product id, and both tables are bucketed by it.
A product's versions and facts therefore lie in buckets of the same number,
and joining the tables moves no row of either. Writes use Spark's dynamic
partition overwrite: a job computes the whole new content of the partitions
it touches, and every other partition keeps its files. Whatever was replaced
before a job stopped, running it again ends in the same tables.
"""

from __future__ import annotations

import zlib
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.functions.scalar import epoch_of_key
from catalog_history.operators.dimension import MergeParts, active_keys, close_versions
from catalog_history.operators.facts import rekey_facts
from catalog_history.operators.keys import require_unique_keys
from catalog_history.schemas import DIMENSION, DIMENSION_COLUMNS, FACT, FACT_COLUMNS, ddl

PARTITIONS = {"dim_product": ("part",), "fact_sales": ("batch", "part"), "staging_dim_product": ("part",)}
SCHEMAS = {"dim_product": DIMENSION, "fact_sales": FACT, "staging_dim_product": DIMENSION}


class Warehouse:
    """Dimension, fact and staging tables below ``root``.

    ``buckets`` is fixed when the tables are made. Choose it so that one run's
    facts of a bucket fill a file: a few for small tables, thousands for 100 TB.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._id = f"{zlib.crc32(self.root.encode()):08x}"
        for table in SCHEMAS:
            if self._folder(table)[1]:
                self._declare(table)

    # -- tables ----------------------------------------------------------------
    def _folder(self, table: str):
        """The table's folder as a Hadoop path, and whether it exists."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return path, fs.exists(path)

    def _name(self, table: str) -> str:
        return f"{table}_{self._id}"

    def _declare(self, table: str) -> None:
        """Make the table known to this session, with its declared columns and all its partitions."""
        keys = PARTITIONS[table]
        columns = ddl(SCHEMAS[table]) + "".join(f", {k} {'BIGINT' if k == 'batch' else 'INT'}" for k in keys)
        path, exists = self._folder(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns}) USING parquet PARTITIONED BY ({', '.join(keys)}) "
            f"CLUSTERED BY (product_id) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{table}'"
        )
        if exists:
            self.spark.sql(f"MSCK REPAIR TABLE {self._name(table)}")
            rows = self.spark.table(self._name(table))
            if not rows.limit(100).where(F.col("part") != self._part()).isEmpty():
                raise ValueError(f"the tables below {self.root} were made with another number of buckets")
        else:
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(path)

    def table_exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def create_tables(self) -> None:
        """Create the dimension and fact tables, empty, where they are missing."""
        for table in ("dim_product", "fact_sales"):
            if not self.table_exists(table):
                self._declare(table)

    def _part(self) -> Column:
        return F.pmod(F.hash("product_id"), F.lit(self.buckets))

    def _read(self, table: str) -> DataFrame:
        if not self.table_exists(table):
            return self.spark.createDataFrame([], T.StructType([*SCHEMAS[table], *(T.StructField(k, T.LongType()) for k in PARTITIONS[table])]))
        return self.spark.table(self._name(table))

    @contextmanager
    def _overwriting(self, mode: str):
        """``dynamic`` overwrites replace only the partitions of the new rows, ``static`` ones the whole table."""
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, mode)
        try:
            yield
        finally:
            self.spark.conf.set(key, before)

    def _replace(self, table: str, rows: DataFrame, mode: str = "dynamic") -> None:
        """Make ``rows`` the whole content of the partitions they belong to, or of the table."""
        if not self.table_exists(table):
            self._declare(table)
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]]
        if table == "fact_sales":
            rows = rows.withColumn("batch", batch_of_facts())
        keys = PARTITIONS[table]
        # Adaptive execution merges small partitions and splits large ones, whatever the size of the load.
        dealt = rows.withColumn("part", self._part()).select(*columns, *keys).hint("rebalance", *keys)
        with self._overwriting(mode):
            dealt.write.insertInto(self._name(table), overwrite=True)

    def _replace_all(self, table: str, rows: DataFrame, scope: Column) -> None:
        """Make ``rows`` the whole content of all partitions in ``scope``, also of those that get no row.

        ``rows`` is read twice, so it should be stored. New partitions take the place of
        old ones at the end of one job; only then are those without rows emptied.
        """
        keys = PARTITIONS[table]
        before = self._read(table).where(scope).select(*keys).distinct().collect()  # at most one per partition
        self._replace(table, rows)
        batch = [batch_of_facts()] if table == "fact_sales" else []
        filled = {tuple(r) for r in rows.select(*batch, self._part()).distinct().collect()}
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in SCHEMAS[table])
        for old in before:
            if tuple(old) not in filled:
                where = ", ".join(f"{k} = {v}" for k, v in zip(keys, old))
                self.spark.sql(f"INSERT OVERWRITE TABLE {self._name(table)} PARTITION ({where}) SELECT {nothing} FROM range(0)")

    # -- dimension ---------------------------------------------------------------
    def dimension(self) -> DataFrame:
        return self._read("dim_product").select(*DIMENSION_COLUMNS)

    def write_dimension(self, dim: DataFrame) -> DataFrame:
        """Store a whole dimension, whose products include all stored ones."""
        self._replace("dim_product", dim)
        return self.dimension()

    def correct_dimension(self, dim: DataFrame) -> DataFrame:
        """Store a whole dimension in which stored products may be missing."""
        self._replace_all("dim_product", dim.checkpoint(), F.lit(True))
        return self.dimension()

    def apply_merge(self, merge: MergeParts) -> DataFrame:
        """Store the result of a merge; only parts with changed or new products are written."""
        touched = merge.changed.select("product_id").union(merge.new.select("product_id")).select(self._part()).distinct()
        parts = [r[0] for r in touched.collect()]  # at most one per bucket
        if parts:
            before = self._read("dim_product").where(F.col("part").isin(parts)).select(*DIMENSION_COLUMNS)
            self._replace("dim_product", close_versions(before, merge.superseded).unionByName(merge.inserted.select(*DIMENSION_COLUMNS)))
        return self.dimension()

    def replace_staging(self, staged: DataFrame) -> DataFrame:
        """Make ``staged`` the whole content of the staging table; returns it read back."""
        self._replace("staging_dim_product", staged, "static")
        return self.staging()

    def staging(self) -> DataFrame:
        return self._read("staging_dim_product").select(*DIMENSION_COLUMNS)

    # -- facts -------------------------------------------------------------------
    def facts(self, batches: list[int] | None = None) -> DataFrame:
        """Stored facts, of the given runs only if there are any given."""
        rows = self._read("fact_sales")
        if batches is not None:
            rows = rows.where(F.col("batch").isin(batches))
        return rows.select(*FACT_COLUMNS)

    def write_facts(self, facts: DataFrame) -> None:
        """Make ``facts`` the whole content of their runs' partitions."""
        self._replace("fact_sales", facts)

    def replace_runs(self, facts: DataFrame, runs: list[int]) -> None:
        """Make ``facts`` all that is stored of the given runs."""
        self._replace_all("fact_sales", facts.select(*FACT_COLUMNS).checkpoint(), F.col("batch").isin(runs))

    def add_facts(self, rows: DataFrame) -> None:
        """Add facts whose keys are not stored yet; facts already stored stay as they are.

        The runs that get new facts are written anew with the old and the new ones, so
        a load that stopped midway is finished by running it again.
        """
        rows = rows.select(*FACT_COLUMNS)
        runs = [r[0] for r in rows.select(batch_of_facts()).distinct().collect()]  # one per crawl run
        old = self.facts(runs)
        self.write_facts(old.unionByName(rows.join(old.select("snapshot_key"), "snapshot_key", "left_anti")))

    def append_facts(self, rows: DataFrame) -> None:
        """Add facts that must be new, matched by column name.

        A null, repeated or stored key raises before anything is written. The rows are
        computed once and kept in the checkpoint folder meanwhile.
        """
        rows = rows.select(*FACT_COLUMNS).checkpoint()
        runs = [r[0] for r in rows.select(batch_of_facts()).distinct().collect()]
        require_unique_keys(rows, self.facts(runs), "snapshot_key")
        self.write_facts(self.facts(runs).unionByName(rows))

    def rekey_facts(self) -> None:
        """Point every stored fact at its product's active version.

        Partitions whose facts all have the right key already are not written.
        """
        keys, facts = active_keys(self.dimension()), self._read("fact_sales")
        wrong = facts.join(keys, "product_id").where(~F.col("active_sk").eqNullSafe(F.col("product_sk")))
        stale: dict[int, list[int]] = {}
        for r in wrong.select("batch", "part").distinct().collect():  # at most one per partition
            stale.setdefault(r.part, []).append(r.batch)
        if stale:
            touched = F.lit(False)
            for part, batches in stale.items():
                touched = touched | ((F.col("part") == part) & F.col("batch").isin(batches))
            self.write_facts(rekey_facts(facts.where(touched).select(*FACT_COLUMNS), self.dimension()))


def batch_of_facts() -> Column:
    """The run epoch in a fact's key; 0 for keys without one."""
    return F.coalesce(epoch_of_key("snapshot_key"), F.lit(0)).alias("batch")
