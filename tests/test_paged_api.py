"""The paged API source fetches every cursor of every run, in parallel ranges."""

import os
import tempfile

from catalog_history.sources.paged_api import PagedApiReader, fetch_pages


def test_fetch_pages_from_saved_responses(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up saved responses: two runs, one throttled page, one page never saved.
    for run in (100, 200):
        os.makedirs(f"{folder}/{run}")
        for cursor in (0, 40, 80):
            if run == 200 and cursor == 80:
                continue
            with open(f"{folder}/{run}/{cursor}.json", "w", encoding="utf-8") as fh:
                fh.write('{"data": [{"id": %d}]}' % (run + cursor))
    with open(f"{folder}/100/40.json.status", "w", encoding="utf-8") as fh:
        fh.write("429")
    runs = spark.createDataFrame([(100,), (200,)], "run_epoch bigint")
    pages = fetch_pages(spark, runs, "file://" + folder + "/{run_epoch}/{cursor}.json", start=0, stop=120, step=40,
                        pages_per_partition=2)
    assert pages.rdd.getNumPartitions() == 4
    got = sorted((r.run_epoch, r.page_cursor, r.http_status) for r in pages.collect())
    assert got == [(100, 0, 200), (100, 40, 429), (100, 80, 200), (200, 0, 200), (200, 40, 200), (200, 80, 404)]
    bodies = {(r.run_epoch, r.page_cursor): r.body for r in pages.collect()}
    assert bodies[(200, 40)] == '{"data": [{"id": 240}]}'


def test_long_crawl_is_dealt_to_few_tasks():
    options = {"url": "file:///none/{run_epoch}/{cursor}.json", "runs": "100:0:100000,200:80:200,300", "stop": "120", "mostPartitions": "8"}
    tasks = PagedApiReader(options).partitions()
    assert len(tasks) == 8
    asked = [(run, c) for t in tasks for run, cursors in t.ranges for c in cursors]
    assert asked == [(100, c) for c in range(0, 100000, 40)] + [(200, c) for c in (80, 120, 160)] + [(300, c) for c in (0, 40, 80)]


def test_runs_with_stretches_of_their_own(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs = spark.createDataFrame([(100, 0, 41), (100, 4000000, 4000001), (200, 80, 81)], "run_epoch bigint, start int, stop int")
    pages = fetch_pages(spark, runs, "file://" + folder + "/{run_epoch}/{cursor}.json")
    assert sorted((r.run_epoch, r.page_cursor) for r in pages.collect()) == [(100, 0), (100, 40), (100, 4000000), (200, 80)]


def test_read_saved_pages_matches_fetch(spark):
    from catalog_history.sources.paged_api import read_saved_pages

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up saved responses for one run, one of them throttled.
    os.makedirs(f"{folder}/100")
    for cursor in (0, 40):
        with open(f"{folder}/100/{cursor}.json", "w", encoding="utf-8") as fh:
            fh.write('{"data": []}')
    with open(f"{folder}/100/40.json.status", "w", encoding="utf-8") as fh:
        fh.write("502\n")
    got = sorted((r.run_epoch, r.page_cursor, r.http_status, r.body) for r in read_saved_pages(spark, folder).collect())
    assert got == [(100, 0, 200, '{"data": []}'), (100, 40, 502, '{"data": []}')]
