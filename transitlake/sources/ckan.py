"""Distributed scan of the paged position API (CKAN ``datastore_search``).

``spark.read.format("ckan_positions")`` reads the feed from offset 0 to its end.
The feed publishes no stable total, so nobody has to know its length: each of
the input partitions takes every n-th page and goes on until it meets the end,
which is a good answer without records.  Each response becomes one raw row with its real
status, shaped like the ``feed_pages`` table, and
:mod:`transitlake.sources.feed` decodes it inside Spark.

Options:

``base_url``
    API root (``https://host``);
``resource_id``
    the feed resource;
``limit``
    records per request (default 1000);
``partitions``
    input partitions that fetch side by side (default 16);
``offset``
    where to start (default 0), to go on where an earlier scan gave up;
``retries``, ``retry_wait``
    how often a failed request is sent again (default 3), and the seconds before the first
    repeat (default 1), doubled before each further one;
``max_failures``
    pages in a row without a good answer after which a partition gives up (default 50);
``timeout``
    seconds per request (default 30).

A page that fails for good is a row with its last status, and the scan goes on behind it. A
partition that gives up adds a row of status ``NOT_ASKED`` at the first offset that it left
out. :func:`transitlake.sources.feed.fetch_report` shows both as missing.

Pages of a live feed fetched in parallel can overlap, which the Silver
deduplication absorbs.  A second action would fetch the feed again, so
:func:`transitlake.plans.layers.ingest_pages` stores the pages before it uses them.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_COLUMNS = ("page_id bigint, resource_id string, request_offset bigint, request_limit int, "
                "fetched_at timestamp, http_status int, body string")

SEARCH_PATH = "/api/3/action/datastore_search"

#: Status of a request that got no answer at all.
NO_ANSWER = 0
#: Status of the row that tells from where on a partition has asked for nothing.
NOT_ASKED = -1


def fetch_http(base_url: str, resource_id: str, limit: int, offset: int,
               timeout: float) -> tuple[int, str]:
    """One GET of the search action; returns the status and the body text."""
    query = urllib.parse.urlencode({"resource_id": resource_id, "limit": limit, "offset": offset})
    url = f"{base_url.rstrip('/')}{SEARCH_PATH}?{query}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except OSError as err:
        return NO_ANSWER, str(err)


def records_in(status: int, body: str) -> int | None:
    """Records of a good answer, or ``None`` for a failed one."""
    if status != 200:
        return None
    try:
        page = json.loads(body)
        return len(page["result"]["records"]) if page["success"] is True else None
    except (ValueError, KeyError, TypeError):
        return None


class EveryNth(InputPartition):
    def __init__(self, first: int, step: int):
        self.first, self.step = first, step


class CkanReader(DataSourceReader):
    def __init__(self, options: dict):
        self.base_url = options["base_url"]
        self.resource_id = options.get("resource_id", "")
        self.limit = int(options.get("limit", 1000))
        self.n = max(1, int(options.get("partitions", 16)))
        self.start = int(options.get("offset", 0))
        self.retries = max(0, int(options.get("retries", 3)))
        self.retry_wait = float(options.get("retry_wait", 1))
        self.max_failures = max(1, int(options.get("max_failures", 50)))
        self.timeout = float(options.get("timeout", 30))

    def partitions(self):
        return [EveryNth(i, self.n) for i in range(self.n)]

    def ask(self, offset: int) -> tuple[int, str, int | None]:
        """Status, body and number of records of a page, after as many repeats as it takes."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(self.retry_wait * 2 ** (attempt - 1))
            status, body = fetch_http(self.base_url, self.resource_id, self.limit, offset, self.timeout)
            if (found := records_in(status, body)) is not None:
                break
        return status, body, found

    def read(self, partition: EveryNth):
        def row(status: int, body: str):
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            return offset // self.limit, self.resource_id, offset, self.limit, now, status, body

        offset, failures = self.start + partition.first * self.limit, 0
        while failures < self.max_failures:
            status, body, found = self.ask(offset)
            yield row(status, body)
            if found == 0:
                return
            failures = failures + 1 if found is None else 0
            offset += partition.step * self.limit
        yield row(NOT_ASKED, "")


class CkanPositions(DataSource):
    """Spark data source ``ckan_positions``: raw pages of the position feed."""

    @classmethod
    def name(cls) -> str:
        return "ckan_positions"

    def schema(self) -> str:
        return PAGE_COLUMNS

    def reader(self, schema):
        return CkanReader(self.options)


def register(spark) -> None:
    """Register the source with a session.

    Its classes travel to the Python workers by value, so executors need no
    copy of this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(CkanPositions)
