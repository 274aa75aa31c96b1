"""Fetch listing pages as their requests arrive, and resume without fetching a landed page again.

A stream of requests names the pages of each new run. Executors send them, repeat
what fails, and land every page's last answer. What counts as done are the landed
pages themselves: a batch that starts again after a stop asks only for those missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalog_history.sources.paged_api import ask
from catalog_history.streaming.ingest import folder_exists, run_until_caught_up

#: Opens a connection on an executor: a function from a request's columns to status and body.
Connect = Callable[[], Callable[[dict], tuple[int, str]]]

PAGE = T.StructType([
    T.StructField("page_key", T.LongType()),
    T.StructField("run_epoch", T.LongType()),
    T.StructField("page_cursor", T.IntegerType()),
    T.StructField("n_requests", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


def http_connection(url: str, headers: dict | None = None, timeout: float = 30) -> Connect:
    """Requests over HTTP; ``url`` may use every column of a request, such as ``{page_cursor}``."""
    from catalog_history.sources.paged_api import _fetch

    return lambda: lambda request: _fetch(url.format(**request), headers or {}, timeout)


def answers(requests: DataFrame, connect: Connect, most: int = 4, pause: float = 1.0) -> DataFrame:
    """One row per request with the last answer it got; see ``PAGE`` for the columns."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        send = connect()
        for batch in batches:
            for i in range(batch.num_rows):  # a page at a time, since bodies can be long
                request = batch.slice(i, 1).to_pylist()[0]
                n, status, body = ask(lambda: send(request), most, pause)
                row = {c: request[c] for c in ("page_key", "run_epoch", "page_cursor")}
                yield pa.RecordBatch.from_pylist(
                    [row | {"n_requests": n, "http_status": status, "body": body}],
                    pa.schema([("page_key", pa.int64()), ("run_epoch", pa.int64()), ("page_cursor", pa.int32()),
                               ("n_requests", pa.int32()), ("http_status", pa.int32()), ("body", pa.string())]))

    return requests.mapInArrow(fetch, PAGE)


def fetch_new_pages(requests: DataFrame, connect: Connect, root: str, at_once: int = 8, most: int = 4,
                    pause: float = 1.0) -> DataFrame:
    """Fetch every page that the stream ``requests`` names and ``root`` does not hold yet.

    ``requests`` has page_key, run_epoch and page_cursor, and whatever else ``connect``
    needs; a page asked for repeatedly is fetched once. The runs of a micro-batch are
    fetched in ascending order, ``at_once`` pages at a time. A page without any answer
    lands with null status and body. Returns all landed pages.
    """
    spark, landed = requests.sparkSession, f"{root}/pages"

    def stored() -> DataFrame:
        if folder_exists(spark, landed):
            return spark.read.schema(PAGE).parquet(landed).select(*PAGE.names)
        return spark.createDataFrame([], PAGE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One value per crawl run in the micro-batch: a short list.
        for run in sorted(r[0] for r in batch.select("run_epoch").distinct().collect()):
            of_run = F.col("run_epoch") == run
            missing = batch.where(of_run).dropDuplicates(["page_key"]).join(stored().where(of_run).select("page_key"), "page_key", "left_anti")
            # Appended: pages that a stopped write left behind are landed pages, and not asked for again.
            answers(missing.repartition(at_once, "page_key"), connect, most, pause).write.mode("append").partitionBy("run_epoch").parquet(landed)

    run_until_caught_up(requests, handle, f"{root}/checkpoint")
    return stored()
