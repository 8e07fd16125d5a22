"""The REST source and the detail fetch over a replay transport (no network)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from strata.plans import extract
from strata.session import read_table
from strata.sources.rest import as_response_log, fetch_details, list_scan
from tests.conftest import assert_same_rows, sf_dir

BASE = "https://catalog-api.invalid/v2"


def _write_replay(path, records):
    with open(path, "w", encoding="utf-8") as fh:
        for url, status, body in records:
            fh.write(json.dumps({"url": url, "status": status, "body": body}) + "\n")


def test_listing_pages_in_parallel(spark, tmp_path):
    # A made-up listing of five resources served in pages of two.
    names = [f"n{i}" for i in range(5)]
    records = [(f"{BASE}/tag?offset=0&limit=1", 200, json.dumps({"count": 5, "results": [{"name": "n0", "url": "u0"}]}))]
    for off in range(0, 5, 2):
        page = [{"name": n, "url": f"{BASE}/tag/{i}/"} for i, n in enumerate(names) if off <= i < off + 2]
        records.append((f"{BASE}/tag?offset={off}&limit=2", 200, json.dumps({"count": 5, "results": page})))
    replay = tmp_path / "replay.jsonl"
    _write_replay(replay, records)
    df = list_scan(spark, f"{BASE}/tag", transport=f"tests.replay:ReplayTransport:{replay}", page_size=2, delay=0)
    assert df.rdd.getNumPartitions() == 2  # three pages, by default at most two at a time
    alone = list_scan(spark, f"{BASE}/tag", transport=f"tests.replay:ReplayTransport:{replay}", page_size=2, delay=0, maxParallelPages=1)
    assert alone.rdd.getNumPartitions() == 1
    assert sorted(r.name for r in df.collect()) == names


def test_retries_until_success_and_gives_up_after_three(spark, tmp_path):
    # Made-up answers: two failures then a success, and a URL that always times out.
    ok = f"{BASE}/item/1/"
    down = f"{BASE}/item/2/"
    _write_replay(
        tmp_path / "replay.jsonl",
        [(ok, 503, "<html>busy</html>"), (ok, 429, "slow down"), (ok, 200, '{"name":"a","stats":[]}'), (down, None, None)],
    )
    urls = spark.createDataFrame([(ok,), (down,)], "url string")
    got = fetch_details(urls, "url", transport=f"tests.replay:ReplayTransport:{tmp_path / 'replay.jsonl'}", delay=0).collect()
    by_url = {}
    for r in got:
        by_url.setdefault(r.url, []).append((r.attempt, r.status))
    assert sorted(by_url[ok]) == [(1, 503), (2, 429), (3, 200)]
    assert sorted(by_url[down]) == [(1, None), (2, None), (3, None)]


def test_refetched_documents_extract_like_the_stored_log(spark, tmp_path):
    # Replay the stored tag member pages and extract links from the refetched log.
    root = sf_dir("sf0.001")
    log = read_table(spark, root, "api_responses").filter("endpoint = 'tag' AND kind = 'detail' AND status = 200")
    latest = extract.counted_documents(extract.classified(log, extract.DATASETS["item_tags"]), per_date=False)
    rows = latest.select("request_url", "body").collect()
    _write_replay(tmp_path / "replay.jsonl", [(r.request_url, 200, r.body) for r in rows])
    urls = latest.select(F.col("request_url").alias("url"))
    fetched = as_response_log(fetch_details(urls, "url", transport=f"tests.replay:ReplayTransport:{tmp_path / 'replay.jsonl'}", delay=0), "url", "tag")
    got = extract.extract(fetched, "item_tags", per_date=False).select("item", "tag")
    want = extract.extract(log, "item_tags", per_date=False).select("item", "tag")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_resume_fetches_only_the_backlog(spark, tmp_path):
    from strata.plans.responses import item_fetch_backlog, resume_item_fetch

    # A made-up log: a listing of three items, one already fetched, one failed, one never tried.
    listing = json.dumps({"count": 3, "results": [{"name": n, "url": f"{BASE}/item/{i}/"} for i, n in enumerate("abc")]})
    log = spark.createDataFrame(
        [
            (1, "item", "list", f"{BASE}/item?offset=0&limit=3", "2026-01-01 00:00:00", 1, 200, listing, None),
            (2, "item", "detail", f"{BASE}/item/0/", "2026-01-01 00:01:00", 1, 200, '{"name":"a","stats":[]}', None),
            (3, "item", "detail", f"{BASE}/item/1/", "2026-01-01 00:02:00", 1, 503, "<html/>", "HTTP 503"),
        ],
        "response_id bigint, endpoint string, kind string, request_url string, requested_at string, attempt int, status int, body string, error string",
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    assert sorted(r.url for r in item_fetch_backlog(log).collect()) == [f"{BASE}/item/1/", f"{BASE}/item/2/"]
    _write_replay(
        tmp_path / "replay.jsonl",
        [(f"{BASE}/item/1/", 200, '{"name":"b","stats":[]}'), (f"{BASE}/item/2/", 200, '{"name":"c","stats":[]}')],
    )
    fetched = resume_item_fetch(log, transport=f"tests.replay:ReplayTransport:{tmp_path / 'replay.jsonl'}", delay=0)
    assert sorted(r.request_url for r in fetched.collect()) == [f"{BASE}/item/1/", f"{BASE}/item/2/"]
    merged = log.unionByName(fetched.withColumn("response_id", F.col("response_id") + 100))
    assert item_fetch_backlog(merged).count() == 0
