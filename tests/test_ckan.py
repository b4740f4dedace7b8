"""The paged API source: reading on to the end of the feed, failed answers, the HTTP branch."""

import io
import json
import urllib.error
import urllib.request

import pytest

from transitlake.sources import ckan


def _scan(monkeypatch, answers, **options):
    """All rows of a scan of a made-up feed; ``answers`` gives status and records by offset."""
    def fetch(base_url, resource_id, limit, offset, timeout):
        status, n = answers(offset)
        return status, json.dumps({"success": True, "result": {"records": [{}] * n}})

    monkeypatch.setattr(ckan, "fetch_http", fetch)
    reader = ckan.CkanReader({"base_url": "https://feed.example.invalid", "limit": "10",
                              "retry_wait": "0"} | options)
    return [row for part in reader.partitions() for row in reader.read(part)]


@pytest.mark.parametrize("partitions", ["1", "4", "40"])
def test_reads_to_the_end_of_a_feed_of_unknown_length(monkeypatch, partitions):
    rows = _scan(monkeypatch, lambda at: (200, max(0, min(10, 125 - at))), partitions=partitions)
    filled = [r[2] for r in rows if json.loads(r[6])["result"]["records"]]
    assert sorted(filled) == list(range(0, 130, 10))


def test_failed_answers_keep_their_status_and_do_not_end_the_scan(monkeypatch):
    rows = _scan(monkeypatch, lambda at: (503, 0) if at == 20 else (200, 10 if at < 50 else 0),
                 partitions="1")
    assert [(r[2], r[5]) for r in rows] == [(0, 200), (10, 200), (20, 503), (30, 200), (40, 200),
                                            (50, 200)]


def test_an_outage_ends_with_its_failures_on_record(monkeypatch):
    rows = _scan(monkeypatch, lambda at: (503, 0), partitions="2", max_failures="3")
    assert [(r[2], r[5]) for r in rows] == [
        (0, 503), (20, 503), (40, 503), (60, ckan.NOT_ASKED),
        (10, 503), (30, 503), (50, 503), (70, ckan.NOT_ASKED)]


def test_scan_goes_on_behind_an_outage(monkeypatch):
    down = range(50, 100, 10)
    rows = _scan(monkeypatch, lambda at: (503, 0) if at in down else (200, 10 if at < 1000 else 0),
                 partitions="1")
    assert [r[2] for r in rows if r[5] == 200] == [a for a in range(0, 1010, 10) if a not in down]
    assert [r[2] for r in rows if r[5] != 200] == list(down)


def test_a_passing_failure_is_asked_again(monkeypatch):
    asked = []

    def answers(at):
        asked.append(at)
        return (503, 0) if asked.count(at) < 3 else (200, 10 if at < 30 else 0)

    rows = _scan(monkeypatch, answers, partitions="1")
    assert [(r[2], r[5]) for r in rows] == [(0, 200), (10, 200), (20, 200), (30, 200)]


def test_a_later_scan_goes_on_where_one_gave_up(monkeypatch):
    rows = _scan(monkeypatch, lambda at: (200, 10 if at < 90 else 0), partitions="1", offset="60")
    assert [r[2] for r in rows] == [60, 70, 80, 90]


def test_no_answer_is_a_row(monkeypatch):
    def refuse(url, timeout):
        raise urllib.error.URLError("refused")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    assert ckan.fetch_http("https://feed.example.invalid", "res", 10, 0, 1)[0] == ckan.NO_ANSWER


def test_http_branch(monkeypatch):
    seen = {}

    class Resp(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(url, timeout):
        seen["url"], seen["timeout"] = url, timeout
        return Resp(b'{"success": true, "result": {"records": []}}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    status, body = ckan.fetch_http("https://feed.example.invalid", "res", 1000, 2000, 30)
    assert status == 200 and json.loads(body)["success"] is True
    assert seen["url"].endswith("/api/3/action/datastore_search?resource_id=res&limit=1000"
                                "&offset=2000")
    assert seen["timeout"] == 30
