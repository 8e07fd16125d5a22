"""The fetch order over stored responses, and the same fetch against a recorded API."""

from __future__ import annotations

import json

import pytest

from strata.plans.fetching import fetch_catalogue, fetch_plan, fetch_plan_job
from strata.plans.reference_sql import reference_sql
from strata.sources.rest import fetch_details
from tests.conftest import assert_same_rows, duckdb_rows, folders, sf_dir


@pytest.mark.parametrize("folder", folders("sf0.01", "odd"))
def test_fetch_plan_equals_its_definition(spark, folder):
    root = sf_dir(folder)
    assert_same_rows(fetch_plan_job(spark, root), duckdb_rows(root, reference_sql("fetch_plan")))


def listing(*urls: str) -> str:
    return json.dumps({"count": len(urls), "results": [{"name": u, "url": u} for u in urls]})


#: Answers of a small API made up for the test, in order: (url, endpoint, kind, status, body).
ANSWERS = [
    ("api/cohort?offset=0", "cohort", "list", 200, listing("api/cohort/1/")),
    ("api/item?offset=0", "item", "list", 503, "<html/>"),
    ("api/item?offset=0", "item", "list", 200, '{"count": 2, "results": [{"na'),
    ("api/item?offset=0", "item", "list", 200, listing("api/item/1/", "api/item/2/", "api/item/3/")),
    ("api/cohort/1/", "cohort", "detail", 200, json.dumps({"name": "c", "families": [{"name": "f", "url": "api/family/7/"}]})),
    ("api/item/1/", "item", "detail", 200, '{"name": "a", "stats": []}'),
    ("api/item/2/", "item", "detail", 404, '{"detail": "Not found."}'),
    ("api/item/3/", "item", "detail", None, None),
    ("api/item/3/", "item", "detail", 500, "busy"),
    ("api/item/3/", "item", "detail", None, None),
    ("api/item/3/", "item", "detail", 200, '{"name": "too late"}'),
    ("api/family/7/", "family", "detail", 200, '{"name": "f", "varieties": []}'),
    ("api/family/8/", "family", "detail", 200, '{"name": "never listed"}'),
]
#: Attempts per URL that a full fetch makes.
TAKEN = {"api/cohort?offset=0": 1, "api/item?offset=0": 3, "api/cohort/1/": 1, "api/item/1/": 1, "api/item/2/": 1, "api/item/3/": 3, "api/family/7/": 1}


def attempts_of(rows) -> dict[str, int]:
    numbers = {}
    for r in rows:
        numbers.setdefault(r.request_url, []).append(r.attempt)
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in numbers.values())
    return {url: len(n) for url, n in numbers.items()}


def test_the_plan_and_a_live_fetch_take_the_same_answers(spark, tmp_path):
    log = [(i, e, k, u, f"2026-01-01 00:00:{i:02}", 1, s, b, None) for i, (u, e, k, s, b) in enumerate(ANSWERS)]
    log.append((99, "item", "detail", "api/item/1/", "2025-12-31 00:00:00", 1, 500, "an earlier day", None))
    schema = "response_id bigint, endpoint string, kind string, request_url string, requested_at string, attempt int, status int, body string, error string"
    stored = spark.createDataFrame(log, schema).selectExpr("* EXCEPT (requested_at)", "CAST(requested_at AS TIMESTAMP) AS requested_at")
    planned = fetch_plan(stored).collect()
    assert attempts_of(planned) == TAKEN

    replay = tmp_path / "replay.jsonl"
    replay.write_text("".join(json.dumps({"url": u, "status": s, "body": b}) + "\n" for u, _, _, s, b in ANSWERS), encoding="utf-8")
    pages = spark.createDataFrame([("api/cohort?offset=0", "cohort"), ("api/item?offset=0", "item")], "request_url string, endpoint string")
    fetched = fetch_catalogue(spark, pages, str(tmp_path / "log"), f"tests.replay:ReplayTransport:{replay}", delay=0).collect()
    row = lambda r: (r.request_url, r.attempt, r.endpoint, r.kind, r.status, r.body)
    assert sorted(map(row, fetched), key=str) == sorted(map(row, planned), key=str)
    assert len({r.response_id for r in fetched}) == len(fetched)


def test_a_fetched_frame_asks_the_api_once(spark, tmp_path):
    # The second answer, made up for the test, would show a second request.
    replay = tmp_path / "replay.jsonl"
    replay.write_text("".join(json.dumps({"url": "u", "status": 200, "body": f"{i}"}) + "\n" for i in range(2)), encoding="utf-8")
    fetched = fetch_details(spark.createDataFrame([("u",)], "url string"), "url", f"tests.replay:ReplayTransport:{replay}", delay=0)
    assert fetched.first().requested_at == fetched.first().requested_at
