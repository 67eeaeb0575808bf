"""The feed API as a Spark data source: ``spark.read.format("feed_api")``.

The option ``requests`` is the path of a Parquet table that names the pages to
ask for (``fetch_id``, ``endpoint``, ``page``). Each page is a partition of its
own; ``pages_per_task`` puts more into one. The rows read are the replies, as
a request log has them, and a request that fails is a row too.

The option ``transport`` says who answers: ``https`` (the default) calls the
API; ``recorded`` repeats the replies that the table of requests holds
itself (``requested_at``, ``status_code``, ``error``, ``body``), for replays of
a log and for tests. A recorded reply without a status is a dropped connection.
"""

from __future__ import annotations

import datetime as dt
import http.client
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedloom.sources.feeds import https_transport, page_url

REPLIES = "fetch_id long, endpoint string, page int, requested_at timestamp, status_code int, error string, body string"
REPLY_TYPES = pa.schema(
    [
        ("fetch_id", pa.int64()), ("endpoint", pa.string()), ("page", pa.int32()), ("requested_at", pa.timestamp("us", "UTC")),
        ("status_code", pa.int32()), ("error", pa.string()), ("body", pa.string()),
    ]
)

# (a request) -> (when it was sent, status, error text or None, body or None); a broken connection raises an error.
Answer = Callable[[dict], tuple[dt.datetime, int, str | None, str | None]]


def call_api(request: dict) -> tuple[dt.datetime, int | None, str | None, str | None]:
    status, body, error = https_transport()(page_url(request["endpoint"], request["page"]))
    return request["sent_at"], status, error, body


def repeat_recorded(request: dict) -> tuple[dt.datetime, int, str | None, str | None]:
    if request["status_code"] is None:
        raise ConnectionError(request["error"] or "no reply")
    return request["requested_at"], request["status_code"], request["error"], request["body"]


TRANSPORTS: dict[str, Answer] = {"https": call_api, "recorded": repeat_recorded}


def ask(request: dict, answer: Answer) -> dict:
    """The log row of a request; a failure of any kind gives a row without a status."""
    request = {**request, "sent_at": dt.datetime.now(dt.UTC)}
    sent_at = request.get("requested_at") or request["sent_at"]
    try:
        sent_at, status, error, body = answer(request)
    except (OSError, http.client.HTTPException, ValueError) as failure:
        status, error, body = None, str(failure) or type(failure).__name__, None
    known = {name: request[name] for name in ("fetch_id", "endpoint", "page")}
    return {**known, "requested_at": sent_at, "status_code": status, "error": error, "body": body}


@dataclass
class Pages(InputPartition):
    """Consecutive requests in a row group of a stored table."""

    file: str
    row_group: int
    start: int
    many: int


class FeedApiReader(DataSourceReader):
    def __init__(self, requests: str, transport: str, pages_per_task: int):
        self.requests, self.transport, self.pages_per_task = requests, transport, pages_per_task

    def partitions(self) -> list[Pages]:
        # Only the files' footers are read here.
        store, path = fs.FileSystem.from_uri(self.requests)
        info = store.get_file_info(path)
        found = [info] if info.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        parts = []
        for file in (f.path for f in found if f.is_file and f.path.endswith(".parquet")):
            footer = pq.read_metadata(file, filesystem=store)
            for group in range(footer.num_row_groups):
                rows = footer.row_group(group).num_rows
                parts += [Pages(file, group, i, min(self.pages_per_task, rows - i)) for i in range(0, rows, self.pages_per_task)]
        return parts

    def read(self, partition: Pages) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.requests)
        with pq.ParquetFile(partition.file, filesystem=store) as file:
            wanted = file.read_row_group(partition.row_group).slice(partition.start, partition.many)
        for batch in wanted.to_batches(max_chunksize=64):
            replies = [ask(request, TRANSPORTS[self.transport]) for request in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(replies, REPLY_TYPES)


class FeedApi(DataSource):
    @classmethod
    def name(cls) -> str:
        return "feed_api"

    def schema(self) -> str:
        return REPLIES

    def reader(self, schema: object) -> FeedApiReader:
        options = self.options
        return FeedApiReader(options["requests"], options.get("transport", "https"), int(options.get("pages_per_task", 1)))


def register_feed_api(spark: SparkSession) -> None:
    """Make ``format("feed_api")`` known to the session."""
    spark.dataSource.register(FeedApi)
