"""Fetching the paged feed with a scripted fetcher, and its HTTP client."""

from __future__ import annotations

import json
import urllib.error

from tidepool.session import job_dir
from tidepool.sources import feed


def page(entity, number, last=None, **more):
    payload = {"page": number, entity: [{"id": number}], **more}
    return json.dumps({"payload": payload if last is None else payload | {"max_page": last}})


class Scripted:
    """Answers made up for the test, by entity, page and attempt."""

    answers = {
        ("items", 1): [(500, None), (200, page("items", 1, 3))],
        ("items", 2): [(200, page("items", 2)[:-4]), (200, page("items", 2) + "x"), (200, page("items", 3)), (200, page("items", 2))],
        ("items", 3): [(503, page("items", 3)), (200, "[]"), (200, None)],
        ("items", 4): [(200, page("items", 4))],
        ("stores", 1): [(200, page("stores", 1) + " \n")],
        ("stores", 2): [(200, page("stores", 2))],
        ("sales", 1): [(404, "{}")],
    }

    def __call__(self, entity, page, attempt):
        own = self.answers.get((entity, page), [])
        return own[attempt - 1] if attempt <= len(own) else None


def test_pages_are_tried_until_usable_and_landed(spark):
    table = f"{job_dir(spark, 'test_feed_fetch')}/landed"
    out = feed.land_feed(spark, Scripted(), table, connections=3)
    got = {(r.entity, r.page): (r.attempts, r.http_status, r.body) for r in out.collect()}
    assert got == {
        ("items", 1): (2, 200, page("items", 1, 3)),
        ("items", 2): (4, 200, page("items", 2)),
        ("items", 3): (3, None, None),
        ("stores", 1): (1, 200, page("stores", 1) + " \n"),
        ("sales", 1): (1, None, None),
    }
    assert out.count() == len(got)


def test_http_fetcher_checks_status_and_time(monkeypatch):
    asked = []

    class Answer:
        status = 200
        read = staticmethod(lambda: "é".encode())
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

    def urlopen(url, timeout):
        asked.append((url, timeout))
        if "page=1" in url:
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        if "page=2" in url:
            raise TimeoutError
        return Answer()

    monkeypatch.setattr(feed.urllib.request, "urlopen", urlopen)
    fetch = feed.HttpFetcher("http://feed.example/api/", timeout=2, attempts=2, wait=0)
    assert fetch("items", 1, 1) == (503, None)
    assert fetch("items", 2, 2) == (0, None)
    assert fetch("items", 3, 1) == (200, "é")
    assert fetch("items", 3, 3) is None
    assert asked[0] == ("http://feed.example/api/items?page=1", 2) and len(asked) == 3
