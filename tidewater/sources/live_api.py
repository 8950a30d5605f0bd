"""A paged JSON API read in parallel as a Spark data source.

The organisation-repositories endpoint returns up to 100 records per page,
most recently updated first, and an empty array after the last page. The
page count is not known in advance, so the work is split into strides: for
``n`` strides, partition ``i`` of an organisation fetches pages ``i+1,
i+1+n, i+1+2n, ...`` until it reaches an empty page. Of many organisations, several
share a partition and are read one after another, because a task costs more than a
short listing. Each partition runs on an executor; the driver only lists partitions. Rows are raw responses
``(org, page_no, status, fetched_at, body)``; parse them with
:func:`tidewater.sources.pages.parsed_records` like landed pages.

Options:

* ``orgs``          - comma-separated organisations (required);
* ``url_template``  - page URL with ``{org}``, ``{page}`` and ``{per_page}``
  (required), e.g. ``https://api.github.com/orgs/{org}/repos?per_page={per_page}&page={page}&sort=updated&direction=desc``;
  a ``file:`` template reads pages saved as files (a missing page is empty);
* ``strides``       - parallel strides per organisation (default 4). All run at
  once, so choose their number by the API's rate limit;
* ``per_page``      - page size (default 100); ``timeout`` - seconds (default 30);
* ``token_env``     - name of the executor environment variable holding a
  bearer token (default ``TIDEWATER_API_TOKEN``). The token itself is never
  a source option, so it never appears in plans or logs;
* ``attempts``      - how often a page is asked for until its answer is good
  (default 1), with ``retry_wait`` seconds in between (default 1);
* ``on_failure``    - what a page without a good answer does: ``fail`` the read
  (default), or ``stop`` its stride, so that other organisations go on;
* ``cursors``       - a JSON object of organisations and ISO times. A stride also
  ends at a page without a record updated at or after its organisation's time.

An answer is good if its status is 200 and its body is a JSON array of objects. Bad answers
are returned too when the page is asked for again or the stride stops.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tidewater.session import fresh_dir

FORMAT = "paged_api"
SCHEMA = "org string, page_no int, status int, fetched_at timestamp, body string, attempt int"
#: From this many organisations on, a partition reads a stride of several.
ORG_GROUPS = 100


@dataclass
class PageStride(InputPartition):
    org: str
    first_page: int
    step: int
    #: Organisations whose same stride is read after it.
    others: tuple[str, ...] = ()


def _fetch_file(url: str) -> tuple[int, str]:
    path = url[len("file://"):] if url.startswith("file://") else url[len("file:"):]
    if os.path.isdir(path):
        parts = sorted(p for p in os.listdir(path) if not p.startswith((".", "_")))
        if not parts:
            return 200, "[]"
        path = os.path.join(path, parts[0])
    if not os.path.exists(path):
        return 200, "[]"
    with open(path, encoding="utf-8") as fh:
        return 200, fh.read().rstrip("\n")


def _fetch_http(url: str, token: str | None, timeout: float) -> tuple[int, str]:
    headers = {"Accept": "application/vnd.github+json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    req = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def is_empty_page(body: str) -> bool:
    """Whether a response is an empty JSON array, however it is spaced."""
    return "".join(body.split()) == "[]"


def has_changes(body: str, since: str | None) -> bool:
    """Whether a page holds a record updated at or after ``since``; one without an update time counts."""
    if since is None:
        return not is_empty_page(body)
    times = [record.get("updated_at") for record in json.loads(body)]
    return any(time is None or _instant(time) >= _instant(since) for time in times)


def _instant(text: str) -> dt.datetime:
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def is_good_answer(status: int, body: str) -> bool:
    """Whether an answer is a page of records: anything else, such as a login form with status 200, ends no walk."""
    try:
        page = json.loads(body) if status == 200 else None
        return isinstance(page, list) and all(isinstance(record, dict) for record in page)
    except ValueError:
        return False


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.orgs = [o.strip() for o in options["orgs"].split(",") if o.strip()]
        self.template = options["url_template"]
        self.strides = max(1, int(options.get("strides", 4)))
        self.per_page = int(options.get("per_page", 100))
        self.timeout = float(options.get("timeout", 30))
        self.token_env = options.get("token_env", "TIDEWATER_API_TOKEN")
        self.attempts = max(1, int(options.get("attempts", 1)))
        self.retry_wait = float(options.get("retry_wait", 1))
        self.cursors = json.loads(options.get("cursors", "{}"))
        self.stops = options.get("on_failure", "fail") == "stop"

    def partitions(self) -> list[PageStride]:
        groups = [self.orgs[k::ORG_GROUPS] for k in range(min(ORG_GROUPS, len(self.orgs)))]
        return [PageStride(group[0], i + 1, self.strides, tuple(group[1:])) for group in groups for i in range(self.strides)]

    def read(self, partition: PageStride) -> Iterator[tuple]:
        for org in (partition.org, *partition.others):
            yield from self._stride(org, partition.first_page, partition.step)

    def _stride(self, org: str, page: int, step: int) -> Iterator[tuple]:
        token = os.environ.get(self.token_env)
        while True:
            url = self.template.format(org=org, page=page, per_page=self.per_page)
            for attempt in range(1, self.attempts + 1):
                status, body = _fetch_file(url) if url.startswith("file:") else _fetch_http(url, token, self.timeout)
                good, last = is_good_answer(status, body), attempt == self.attempts
                if not good and last and not self.stops:
                    raise RuntimeError(f"{url}: no page of records after {attempt} attempts, last status {status}")
                yield (org, page, status, dt.datetime.now(dt.timezone.utc), body, attempt)
                if good:
                    break
                if last:
                    return
                time.sleep(self.retry_wait)
            if not has_changes(body, self.cursors.get(org)):
                return
            page += step


class PagedApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> PagedApiReader:
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("paged_api")`` available in this session.

    The source is sent to the Python workers by value, so executors read
    pages without this package being installed on them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiSource)


def read_pages(spark: SparkSession, orgs: list[str], url_template: str, strides: int = 4, **options) -> DataFrame:
    """The responses of every organisation's pages, fetched in parallel strides."""
    register(spark)
    return (
        spark.read.format(FORMAT)
        .option("orgs", ",".join(orgs))
        .option("url_template", url_template)
        .option("strides", strides)
        .options(**options)
        .load()
    )


def read_org_pages(spark: SparkSession, orgs: list[str], url_template: str,
                   strides: int = 4) -> DataFrame:
    """:func:`read_pages` cut at each organisation's first empty page.

    The API is asked once, when this is called: its answers are kept in the
    working folder, and the result reads them from there.
    """
    path = fresh_dir(spark, "api-pages")
    read_pages(spark, orgs, url_template, strides).write.parquet(path)
    return pages_until_empty(spark.read.parquet(path))


def pages_until_empty(responses: DataFrame) -> DataFrame:
    """Each organisation's responses up to and including its first empty page.

    Strides run independently, so one may fetch a page beyond the end that
    is not empty (the listing changed while it was read); such pages are
    cut here. The end page is found with a grouped minimum and joined back.
    """
    ends = responses.filter(F.json_array_length("body") == 0).groupBy("org").agg(
        F.min("page_no").alias("_end")
    )
    kept = responses.join(ends, "org", "left")
    return kept.filter(F.col("_end").isNull() | (F.col("page_no") <= F.col("_end"))).drop("_end")
