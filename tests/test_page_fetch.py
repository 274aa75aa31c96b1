"""Pages fetched from a failing API: retries, answers kept as they are, and restarts."""

import os
import tempfile

import pytest

from catalog_history.sources.paged_api import ask, fetch_pages
from catalog_history.streaming.page_fetch import fetch_new_pages

REQUEST = "page_key long, run_epoch long, page_cursor int"


@pytest.mark.parametrize(("replies", "expected"), [
    ([(200, "a")], (1, 200, "a")),
    ([(404, "none")], (1, 404, "none")),
    ([None, (429, ""), (200, "b")], (3, 200, "b")),
    ([(500, "x"), (502, "y"), (503, "z"), None], (4, None, None)),
    ([None, None, None, (599, "last"), (200, "too late")], (4, 599, "last")),
])
def test_ask_again_until_final(replies, expected):
    left = iter(replies)

    def send():
        reply = next(left)
        if reply is None:
            raise ConnectionRefusedError
        return reply

    assert ask(send, 4, pause=0) == expected


def test_no_answer_is_a_row(spark):
    runs = spark.createDataFrame([(100,)], "run_epoch bigint")
    # Nothing listens on port 9 of this machine, so the connection is refused.
    pages = fetch_pages(spark, runs, "http://127.0.0.1:9/{cursor}", stop=80, requests=2, pause=0)
    assert sorted(tuple(r) for r in pages.select("page_cursor", "http_status", "body").collect()) == [(0, None, None), (40, None, None)]


def test_restart_fetches_only_missing_pages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{folder}/asked")

    def connection(broken_run):
        """A made-up API that notes every request and stops the whole job at one run."""
        def connect():
            def send(request):
                with open(f"{folder}/asked/{request['page_key']}", "a", encoding="utf-8") as notes:
                    notes.write("x")
                if request["run_epoch"] == broken_run:
                    raise RuntimeError("made-up stop")
                if request["page_key"] == 3:
                    raise TimeoutError
                return 200, f"\r\n{request['page_key']}é "
            return send
        return connect

    def requests():
        return spark.readStream.schema(REQUEST).parquet(f"{folder}/requests")

    # Runs 10 to 12 with two pages each; one of them is asked for twice.
    rows = [(key, 10 + key // 2, 40 * (key % 2)) for key in range(6)] + [(0, 10, 0)]
    spark.createDataFrame(rows, REQUEST).coalesce(1).write.parquet(f"{folder}/requests")
    with pytest.raises(Exception, match="made-up stop"):
        fetch_new_pages(requests(), connection(12), f"{folder}/out", at_once=2, pause=0)
    before = {key: os.path.getsize(f"{folder}/asked/{key}") for key in range(4)}
    assert before == {0: 1, 1: 1, 2: 1, 3: 4}

    # A late page of the first run and a repeated request arrive before the restart.
    spark.createDataFrame([(6, 10, 80), (1, 10, 40)], REQUEST).write.mode("append").parquet(f"{folder}/requests")
    for _ in range(2):
        pages = fetch_new_pages(requests(), connection(None), f"{folder}/out", at_once=2, pause=0)
        got = {r.page_key: (r.run_epoch, r.page_cursor, r.n_requests, r.http_status, r.body) for r in pages.collect()}
        expected = {key: (run, cursor, 1, 200, f"\r\n{key}é ") for key, run, cursor in [*rows, (6, 10, 80)]}
        assert got == expected | {3: (11, 40, 4, None, None)} and pages.count() == 7
    assert {key: os.path.getsize(f"{folder}/asked/{key}") for key in range(4)} == before
