"""Repeated refreshes over one state lose no response and no landed file."""

from __future__ import annotations

import datetime
import json

from strata.plans.refresh import CatalogRefresh

RESPONSES = "response_id bigint, endpoint string, kind string, request_url string, requested_at timestamp, attempt int, status int, body string, error string"


def category_page(number: int, at: str, items: list[str]) -> tuple:
    # Responses made up for the test.
    members = [{"slot": 1, "item": {"name": i, "url": f"u/item/{i}/"}} for i in items]
    body = json.dumps({"id": number, "name": f"c{number}", "members": members})
    return (number, "category", "detail", f"u/category/{number}/", datetime.datetime.fromisoformat(at), 1, 200, body, None)


def test_responses_that_arrive_later_on_a_date_land_too(spark, tmp_path):
    pages = [category_page(1, "2026-01-01T08:00:00", ["a", "b"]), category_page(2, "2026-01-01T20:00:00", ["c"]), category_page(3, "2026-01-02T08:00:00", ["d"])]
    lines = [("item_categories/2026-01-01/x.csv", 1, "item,category"), ("item_categories/2026-01-01/x.csv", 2, "e,c5"), ("item_metrics/2026-01-01/x.csv", 2, "NA,hp,a")]
    log = spark.createDataFrame(lines, "file_path string, line_no bigint, line string").selectExpr("*", "current_timestamp() AS landed_at")
    refresh = CatalogRefresh(spark, str(tmp_path / "state"))

    def stored(n_pages: int, today: str) -> list[str]:
        refresh.run(spark.createDataFrame(pages[:n_pages], RESPONSES), datetime.date.fromisoformat(today), log)
        return sorted(r.item_name for r in refresh.promoters["item_categories"].table().collect())

    assert stored(1, "2026-01-01") == ["e"]  # the date is not over, but the landed file loads
    assert stored(2, "2026-01-01") == ["e"]
    assert stored(3, "2026-01-02") == ["a", "b", "c", "e"]
    assert stored(3, "2026-01-03") == ["a", "b", "c", "d", "e"]
