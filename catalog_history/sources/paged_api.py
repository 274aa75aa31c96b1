"""A Spark data source that fetches the shop's paged listing API in parallel.

Each crawl run asks for pages at cursors ``start, start+step, ... < stop``.
The source splits every run's cursors into ranges and deals these to a number
of input partitions that suits the cluster, so executors fetch pages
concurrently (the number of partitions caps the concurrency the shop sees). Every response is landed as a row with its run
epoch, cursor, HTTP status, fetch time and raw body; a failed request is a
row with its status, or with neither status nor body if nobody answered. It is
not a lost page, and validation happens downstream. Requests that may succeed
later are repeated a few times, with growing pauses.

The URL template may use ``{cursor}`` and ``{run_epoch}``; ``file://``
templates read saved responses, which is how pages are replayed.
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from catalog_history.session import new_work_dir

PAGE_SCHEMA = "run_epoch bigint, page_cursor int, http_status int, fetched_at timestamp, body string"


class CursorRanges(InputPartition):
    """Ranges of cursors that one task fetches, each with its run."""

    def __init__(self, ranges: list[tuple[int, range]]):
        super().__init__(ranges)
        self.ranges = ranges


def is_final(status: int) -> bool:
    """Whether asking again would not help: neither throttled nor a fault of the server."""
    return status != 429 and status < 500


def ask(send: Callable[[], tuple[int, str]], requests: int = 4, pause: float = 1.0) -> tuple[int, int | None, str | None]:
    """Call ``send`` until its answer is final, at most ``requests`` times.

    ``send`` returns status and body, and raises an ``OSError`` or ``HTTPException`` when
    it gets no answer. The pause doubles after every request. Returns the number of
    requests, then status and body of the last one, null if it got no answer.
    """
    for n in range(1, requests + 1):
        try:
            status, body = send()
        except (OSError, http.client.HTTPException):
            status, body = None, None
        if n == requests or (status is not None and is_final(status)):
            break
        time.sleep(pause * 2 ** (n - 1))
    return n, status, body


def _fetch(url: str, headers: dict, timeout: float) -> tuple[int, str]:
    import urllib.error
    import urllib.request

    if url.startswith("file://"):
        # A saved response: the body, and its status in "<file>.status" when it was not 200.
        path = url[len("file://"):]
        try:
            with open(path, encoding="utf-8") as fh:
                body = fh.read()
        except FileNotFoundError:
            return 404, ""
        try:
            with open(path + ".status", encoding="utf-8") as fh:
                return int(fh.read().strip()), body
        except FileNotFoundError:
            return 200, body
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.template = options["url"]
        common = [int(options.get("start", "0")), int(options.get("stop", "400"))]
        # Each entry is a run's epoch, or epoch:start:stop.
        runs = [[int(n) for n in r.split(":")] for r in options["runs"].split(",") if r]
        self.runs = [r if len(r) == 3 else r + common for r in runs]
        self.step = int(options.get("step", "40"))
        self.pages_per_partition = int(options.get("pagesPerPartition", "4"))
        self.most_partitions = int(options.get("mostPartitions", "64"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", "30"))
        self.requests = int(options.get("requests", "4"))
        self.pause = float(options.get("pause", "1"))

    def partitions(self):
        ranges = []
        for run, start, stop in self.runs:
            cursors = range(start, stop, self.step)
            ranges += [(run, cursors[i : i + self.pages_per_partition]) for i in range(0, len(cursors), self.pages_per_partition)]
        # Starting a task costs more than fetching a few pages, so a long crawl gives each task many ranges.
        n = min(len(ranges), self.most_partitions)
        return [CursorRanges(ranges[i * len(ranges) // n : (i + 1) * len(ranges) // n]) for i in range(n)]

    def read(self, partition: CursorRanges):
        for run_epoch, cursor in ((run, c) for run, cursors in partition.ranges for c in cursors):
            url = self.template.format(cursor=cursor, run_epoch=run_epoch)
            # A saved response stays what it is.
            requests = 1 if url.startswith("file://") else self.requests
            _, status, body = ask(lambda: _fetch(url, self.headers, self.timeout), requests, self.pause)
            yield (run_epoch, cursor, status, dt.datetime.now(dt.timezone.utc), body)


class PagedApiSource(DataSource):
    """``spark.read.format("shop_pages")``: options url, runs, start, stop, step, pagesPerPartition,
    mostPartitions, headers, timeout, requests (most for one page) and pause (seconds before the second one)."""

    @classmethod
    def name(cls) -> str:
        return "shop_pages"

    def schema(self) -> str:
        return PAGE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)


def fetch_pages(
    spark: SparkSession,
    runs: DataFrame,
    url_template: str,
    start: int = 0,
    stop: int = 400,
    step: int = 40,
    pages_per_partition: int = 4,
    headers: dict | None = None,
    requests: int = 4,
    pause: float = 1.0,
) -> DataFrame:
    """Fetch every run's pages in parallel cursor ranges and return the landed responses.

    ``runs`` names the crawl runs (``run_epoch``). Runs whose listings differ in
    length can have ``start`` and ``stop`` columns of their own, with a row for each
    unbroken stretch of pages. The list is passed to the source as an option. Ranges of
    ``pages_per_partition`` pages are dealt to four tasks per core at most. The responses
    are written once, below the shared folder, and read back: later actions fetch nothing.
    """
    spark.dataSource.register(PagedApiSource)
    own = ["start", "stop"] if "start" in runs.columns else []
    # One value per crawl run, or per stretch of its pages.
    crawls = sorted(tuple(r) for r in runs.select("run_epoch", *own).distinct().collect())
    pages = (
        spark.read.format("shop_pages")
        .option("url", url_template)
        .option("runs", ",".join(":".join(map(str, c)) for c in crawls))
        .option("start", str(start))
        .option("stop", str(stop))
        .option("step", str(step))
        .option("pagesPerPartition", str(pages_per_partition))
        .option("mostPartitions", str(4 * spark.sparkContext.defaultParallelism))
        .option("headers", json.dumps(headers or {}))
        .option("requests", str(requests))
        .option("pause", str(pause))
        .load()
        .withColumn("landed_at", F.current_timestamp())
    )
    landed = new_work_dir(spark, "fetched-pages")
    pages.write.parquet(landed)
    return spark.read.schema(pages.schema).parquet(landed)


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved responses laid out as ``<folder>/<run_epoch>/<page_cursor>.json``, one row per file.

    Spark's whole-text reader spreads the files over tasks; run and cursor
    come from each file's path. A ``<file>.status`` file beside a response
    holds its HTTP status when it was not 200.
    """
    files = (
        spark.read.option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )
    pattern = r"/(\d+)/(\d+)\.json(\.status)?$"
    parsed = files.select(
        F.regexp_extract("path", pattern, 1).cast("long").alias("run_epoch"),
        F.regexp_extract("path", pattern, 2).cast("int").alias("page_cursor"),
        (F.regexp_extract("path", pattern, 3) != "").alias("_is_status"),
        "body",
    ).where(F.col("run_epoch").isNotNull())
    bodies = parsed.where(~F.col("_is_status")).drop("_is_status")
    statuses = parsed.where(F.col("_is_status")).select(
        "run_epoch", "page_cursor", F.trim("body").cast("int").alias("_status")
    )
    return bodies.join(statuses, ["run_epoch", "page_cursor"], "left").select(
        "run_epoch",
        "page_cursor",
        F.coalesce("_status", F.lit(200)).alias("http_status"),
        "body",
    )
