"""The ``http`` data source: poll JSON endpoints and post rows, on the executors.

Reading (``spark.read.format("http")`` / ``spark.readStream.format("http")``) gives one raw
response per poll: ``endpoint, poll, fetched_at, status, body``.  Each endpoint is one
input partition, so many endpoints are polled in parallel over one connection each; a poll
that times out, fails or is not answered with a 2xx status gives no row and polling goes on.  Decode the bodies with
``rillet.operators.spend.decode_transactions`` (or ``rillet.functions.json_codec``).  As a
stream, every micro-batch polls each endpoint ``polls_per_batch`` times; polls cannot be
replayed, so delivery is best-effort — land responses in files for exactly-once state.

Writing (``df.write.format("http")``) posts each row's ``body`` column (build it with
``rillet.functions.json_codec.encode``) as ``application/json``, reusing one connection per
partition.  A task retry posts its rows again, so receivers should upsert by key.

Options: ``url`` (one address, commas and all) or ``urls`` (a JSON list, or addresses
separated by commas; a missing scheme means ``http://``),
``type`` (``GET`` or ``POST``, any case; reads default to GET), ``body`` (POST payload),
``headers`` (a JSON object), ``format`` (``json`` only), ``timeout_ms`` (5000),
``polls_per_batch`` (1), ``interval_ms`` between them (1000), and ``transport``: ``http``
(default), ``recorded:<path>`` (read responses recorded in a Parquet table of ``endpoint,
fetched_at, poll_id, status, body``; a stream reads each row group as one partition) or
``capture:<folder>`` (write posted bodies to JSON-lines files in that existing shared folder).
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterator
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urlsplit

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

RESPONSE_SCHEMA = "endpoint string, poll long, fetched_at timestamp, status int, body string"
KNOWN_OPTIONS = {"url", "urls", "type", "body", "headers", "format", "timeout_ms", "interval_ms", "polls_per_batch",
                 "transport", "path"}


def normalize_url(url: str) -> str:
    url = url.strip()
    return url if "://" in url else "http://" + url


class HttpOptions:
    def __init__(self, options: dict[str, str], writing: bool):
        unknown = {k for k in options if k.lower() not in KNOWN_OPTIONS}
        if unknown:
            raise ValueError(f"unknown http options: {sorted(unknown)}")
        opts = {k.lower(): v for k, v in options.items()}
        several, one = opts.get("urls"), opts.get("url") or opts.get("path")
        if not several and not one:
            raise ValueError("the http source needs 'url' or 'urls'")
        if several:
            found = json.loads(several) if several.lstrip().startswith("[") else several.split(",")
            self.endpoints = [u.strip() for u in found if u.strip()]
        else:
            self.endpoints = [one.strip()]
        self.method = (opts.get("type") or ("POST" if writing else "GET")).upper()
        if self.method not in ("GET", "POST"):
            raise ValueError(f"type must be GET or POST, not {self.method!r}")
        self.body = opts.get("body")
        self.headers = json.loads(opts["headers"]) if opts.get("headers") else {}
        if (opts.get("format") or "json").lower() != "json":
            raise ValueError("only the json format is supported")
        self.timeout = int(opts.get("timeout_ms", "5000")) / 1000.0
        self.interval = int(opts.get("interval_ms", "1000")) / 1000.0
        self.polls_per_batch = int(opts.get("polls_per_batch", "1"))
        self.transport = opts.get("transport", "http")


# ------------------------------------------------------------------------------ transports

class Connections:
    """Open connections by host, each reused for all calls of one partition."""

    def __init__(self, timeout: float):
        self.timeout, self.open = timeout, {}

    def call(self, url: str, method: str, body: str | None, headers: dict) -> tuple[int, str]:
        """The status and text of the answer; a failed call closes its connection."""
        parts = urlsplit(normalize_url(url))
        host = (parts.scheme, parts.netloc)
        if host not in self.open:
            kind = HTTPSConnection if parts.scheme == "https" else HTTPConnection
            self.open[host] = kind(parts.netloc, timeout=self.timeout)
        data = body.encode("utf-8") if method == "POST" and body is not None else None
        sent = {"Content-Type": "application/json"} if data is not None else {}
        try:
            self.open[host].request(method, (parts.path or "/") + (f"?{parts.query}" if parts.query else ""), data,
                                    sent | {k: str(v) for k, v in headers.items()})
            answer = self.open[host].getresponse()
            return answer.status, answer.read().decode("utf-8", errors="replace")
        except Exception:
            self.open.pop(host).close()
            raise

    def close(self) -> None:
        for connection in self.open.values():
            connection.close()


def succeeded(status: int | None) -> bool:
    return status is not None and 200 <= status < 300


def _row_groups(path: str) -> list:
    """The row groups of a recorded table, in order."""
    import pyarrow.dataset as ds

    return [group for fragment in ds.dataset(path, format="parquet").get_fragments() for group in fragment.split_by_row_group()]


RECORDED = ["endpoint", "poll_id", "fetched_at", "status", "body"]


class EndpointPartition(InputPartition):
    """Polls ``start`` up to ``end`` of an endpoint."""

    def __init__(self, endpoint: str, start: int, end: int):
        super().__init__(endpoint)
        self.endpoint, self.start, self.end = endpoint, start, end


class RecordedPartition(InputPartition):
    """One row group of a recorded table."""

    def __init__(self, group: int):
        super().__init__(group)
        self.group = group


def _poll(opts: HttpOptions, part: EndpointPartition) -> Iterator[tuple]:
    connections = Connections(opts.timeout)
    try:
        for n in range(part.start, part.end):
            if n > part.start:
                time.sleep(opts.interval)
            try:
                status, body = connections.call(part.endpoint, opts.method, opts.body, opts.headers)
            except (OSError, HTTPException):  # a timeout or refused connection skips this poll
                continue
            if succeeded(status):
                yield (part.endpoint, n, dt.datetime.now(dt.timezone.utc), status, body)
    finally:
        connections.close()


def _recorded_group(opts: HttpOptions, part: RecordedPartition) -> Iterator[tuple]:
    group = _row_groups(opts.transport[9:])[part.group]
    for batch in group.to_batches(columns=RECORDED):
        for row in batch.to_pylist():
            if row["endpoint"] in opts.endpoints and succeeded(row["status"]):
                yield tuple(row.values())


def _first_recorded(opts: HttpOptions, endpoint: str) -> Iterator[tuple]:
    import pyarrow.compute as pc
    import pyarrow.dataset as ds

    wanted = (pc.field("endpoint") == endpoint) & (pc.field("status") >= 200) & (pc.field("status") < 300)
    for row in ds.dataset(opts.transport[9:], format="parquet").head(1, columns=RECORDED, filter=wanted).to_pylist():
        yield tuple(row.values())


# --------------------------------------------------------------------------------- reading

class HttpReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.opts = HttpOptions(options, writing=False)

    def partitions(self):
        return [EndpointPartition(e, 0, 1) for e in self.opts.endpoints]

    def read(self, partition: EndpointPartition):
        if self.opts.transport.startswith("recorded:"):
            yield from _first_recorded(self.opts, partition.endpoint)
        else:
            yield from _poll(self.opts, partition)


class HttpStreamReader(DataSourceStreamReader):
    """Each batch polls every endpoint ``polls_per_batch`` times.

    A poll's number is the clock's milliseconds when its batch was planned, plus its place
    in the batch, so numbers and offsets go on rising after a restart.  The offset of a
    recorded table counts its row groups.
    """

    def __init__(self, options: dict[str, str]):
        self.opts = HttpOptions(options, writing=False)
        self.recorded = self.opts.transport.startswith("recorded:")

    def initialOffset(self) -> dict:
        return {"next": 0}

    def latestOffset(self) -> dict:
        if self.recorded:
            return {"next": len(_row_groups(self.opts.transport[9:]))}
        return {"next": int(time.time() * 1000) + self.opts.polls_per_batch}

    def partitions(self, start: dict, end: dict):
        first, last = int(start["next"]), int(end["next"])
        if self.recorded:
            return [RecordedPartition(group) for group in range(first, last)]
        first = max(first, last - self.opts.polls_per_batch)
        return [EndpointPartition(e, first, last) for e in self.opts.endpoints if first < last]

    def read(self, partition: InputPartition):
        yield from _recorded_group(self.opts, partition) if self.recorded else _poll(self.opts, partition)

    def commit(self, end: dict) -> None:
        return None


# --------------------------------------------------------------------------------- writing

class PostMessage(WriterCommitMessage):
    def __init__(self, rows: int, failed: int):
        self.rows, self.failed = rows, failed


def _post_rows(opts: HttpOptions, rows: Iterator) -> PostMessage:
    """Post every row's ``body``, with its ``post_key``, if it has one, as the ``Idempotency-Key``.

    Spark repeats a failed task with the same rows, so a receiver that remembers keys takes each once.
    """
    n = failed = 0
    capture = opts.transport[8:] if opts.transport.startswith("capture:") else None
    out, connections = None, Connections(opts.timeout)
    if capture:
        out = open(f"{capture.removeprefix('file://')}/{uuid.uuid4().hex}.jsonl", "w", encoding="utf-8")
    try:
        for row in rows:
            body, key = row["body"], row["post_key"] if "post_key" in row else None
            keyed = {"post_key": key} if key is not None else {}
            for url in opts.endpoints:
                n += 1
                if out is not None:
                    out.write(json.dumps({"url": normalize_url(url), "body": body} | keyed, ensure_ascii=False) + "\n")
                    continue
                status, _ = connections.call(url, "POST", body, opts.headers | ({"Idempotency-Key": key} if keyed else {}))
                if not succeeded(status):
                    raise RuntimeError(f"POST {url} answered {status}")
    finally:
        connections.close()
        if out is not None:
            out.close()
    return PostMessage(n, failed)


class HttpWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.opts = HttpOptions(options, writing=True)

    def write(self, iterator):
        return _post_rows(self.opts, iterator)


class HttpStreamWriter(DataSourceStreamWriter):
    def __init__(self, options: dict[str, str]):
        self.opts = HttpOptions(options, writing=True)

    def write(self, iterator):
        return _post_rows(self.opts, iterator)

    def commit(self, messages, batchId) -> None:
        return None

    def abort(self, messages, batchId) -> None:
        return None


class HttpDataSource(DataSource):
    """``format("http")``: see the module documentation for options."""

    @classmethod
    def name(cls) -> str:
        return "http"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return HttpReader(self.options)

    def streamReader(self, schema):
        return HttpStreamReader(self.options)

    def writer(self, schema, overwrite):
        if "body" not in schema.fieldNames():
            raise ValueError("the http sink posts a 'body' column; build it with json_codec.encode")
        return HttpWriter(self.options)

    def streamWriter(self, schema, overwrite):
        return HttpStreamWriter(self.options)


def register(spark) -> None:
    """Register ``format("http")`` in the session (and ship the package to workers)."""
    import sys

    from pyspark import cloudpickle

    from rillet.session import ship_package

    ship_package(spark)
    # The stream planner runs the source in a Python process that may not see shipped
    # files, so the connector's classes travel by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(HttpDataSource)
