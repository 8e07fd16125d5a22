"""A transport for tests that answers from recorded responses instead of a network."""

from __future__ import annotations

import json


class ReplayTransport:
    """Answers from a JSON-lines file (``url, status, body``): the n-th request of a URL gets its n-th record."""

    def __init__(self, path: str):
        self.records: dict[str, list[tuple[int | None, str | None]]] = {}
        with open(path, encoding="utf-8") as fh:
            for line in fh:
                rec = json.loads(line)
                self.records.setdefault(rec["url"], []).append((rec["status"], rec["body"]))
        self.seen: dict[str, int] = {}

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        answers = self.records.get(url)
        if not answers:
            return 404, '{"detail":"Not found."}', "HTTP 404"
        i = self.seen.get(url, 0)
        self.seen[url] = i + 1
        status, body = answers[min(i, len(answers) - 1)]
        if status is None:
            return None, None, "read timeout"
        return status, body, None if status == 200 else f"HTTP {status}"
