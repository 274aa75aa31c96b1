import zlib
from collections import Counter

from catalog_history.llm.sharding import assign_shards

COLUMNS = "doc_id long, text string, shard string"


def test_shards_differ_by_one_row_and_few_rows_move(spark):
    # Invented rows: a third are copies of one text, and there are null ids and texts, empty and long texts.
    texts = ["the same text"] * 300 + [None, "", "é" * 70_000] + [f"text {i}" for i in range(600)]
    rows = [(None if i % 50 == 7 else i, t, "own column") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS)
    first, again, more = ([r.asDict() for r in assign_shards(docs, n).collect()] for n in (24, 24, 25))
    assert Counter(map(str, first)) == Counter(map(str, again))
    data = lambda t: (t or "").encode()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in first) == Counter(
        (i, len(data(t)) + 8, zlib.crc32(data(t))) for i, t, _ in rows)
    for result, shards in ((first, 24), (more, 25)):
        slots = {}
        for r in result:
            slots.setdefault(r["shard"], []).append(r["slot"])
        sizes = [len(s) for s in slots.values()]
        assert set(slots) == set(range(shards)) and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r["doc_id"]: r["shard"] for r in first if r["doc_id"] is not None}
    moved = sum(before[r["doc_id"]] != r["shard"] for r in more if r["doc_id"] is not None)
    assert moved < 0.12 * len(before)  # a plain modulo moves 96%


def test_slack_lets_documents_stay_at_home(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text")
    found = [assign_shards(docs, 10, slack).where("shard <> home_shard").count() for slack in (0.0, 0.5)]
    assert found[0] > found[1] == 0
    sizes = assign_shards(docs, 10, 0.05).groupBy("shard").count().collect()
    assert max(r["count"] for r in sizes) <= 525


def test_few_rows_and_one_shard(spark):
    assert assign_shards(spark.createDataFrame([], COLUMNS)).count() == 0
    two = spark.createDataFrame([(1, "a", ""), (1, "a", "")], COLUMNS)
    assert sorted(r.slot for r in assign_shards(two, 1).collect()) == [0, 1]
    assert len({r.shard for r in assign_shards(two, 2).collect()}) == 2
