"""Plain-Python statements of what each operator returns, row by row, for comparison.

Nothing here uses Spark: tables are read with pyarrow and processed sequentially, as the
definitions say (state machines in arrival order, sequential sums, explicit sessions).
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
WS = " \t\n\x0b\x0c\r"


def us(t):
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    d = t - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def rows(tables_dir: str, name: str) -> list[dict]:
    out = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
    for r in out:
        for k, v in r.items():
            if isinstance(v, dt.datetime):
                r[k] = us(v)
    return out


def collect(df: DataFrame) -> list[tuple]:
    """Rows of a DataFrame with timestamps as epoch microseconds."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def same(a, b, tol=1e-6):
    """Multiset equality of row lists, floats compared with a relative tolerance."""

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, repr(v)) for v in r)

    a, b = sorted(a, key=key), sorted(b, key=key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=tol, abs_tol=tol):
                    return False
            elif u != v:
                return False
    return True


# ----------------------------------------------------------------------------- splitting

def java_split(s: str, seps: str) -> list[str]:
    if s == "":
        return [""]
    parts = re.split("[" + re.escape(seps) + "]", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def tokens(s):
    return java_split(s, WS)


def fields(s):
    return java_split(s, ",")


def tokenize(lines):
    return [(r["line_id"], i, w) for r in lines if r["value"] is not None for i, w in enumerate(tokens(r["value"]))]


def window_start(t, size_us):
    return t - t % size_us


def word_count(lines, size_us=5_000_000):
    c = defaultdict(int)
    for r in lines:
        if r["value"] is None:
            continue
        for w in tokens(r["value"]):
            c[(window_start(r["arrival_ts"], size_us), w)] += 1
    return [(s, s + size_us, w, n) for (s, w), n in c.items()]


def guard(lines, forbidden="gg"):
    out = []
    for r in lines:
        if r["value"] is None:
            continue
        hit = [w for w in tokens(r["value"]) if w.lower() == forbidden]
        if hit:
            out.append((r["line_id"], r["arrival_ts"], r["value"], hit[0]))
    return out


def MSG(v, k):
    return "触发短句:" + v + ", 关键字：" + k


def keyword_filter(lines, kw="java"):
    return [(r["line_id"], r["value"], kw, MSG(r["value"], kw)) for r in lines if r["value"] is not None and kw in r["value"]]


def dynamic_keyword(lines, updates, default="java"):
    seen, ups = set(), []
    for u in updates:
        if u["update_id"] in seen:
            continue
        seen.add(u["update_id"])
        ups.append(u)
    ups.sort(key=lambda u: (u["arrival_ts"], u["seq"]))
    out = []
    for r in lines:
        if r["value"] is None:
            continue
        kw = default
        for u in ups:
            if u["arrival_ts"] <= r["arrival_ts"]:
                kw = u["keyword"]
            else:
                break
        if kw is not None and kw in r["value"]:
            out.append((r["line_id"], r["arrival_ts"], r["value"], kw, MSG(r["value"], kw)))
    return out


# ----------------------------------------------------------------------------- clicks

def parse_clicks(lines):
    out = []
    for r in lines:
        if r["value"] is None:
            continue
        f = fields(r["value"])
        if len(f) == 2:
            out.append((r["line_id"], r["arrival_ts"], f[0], f[1]))
    return out


def click_rejects(lines):
    out = []
    for r in lines:
        if r["value"] is None:
            out.append((r["line_id"], None, None))
        else:
            n = len(fields(r["value"]))
            if n != 2:
                out.append((r["line_id"], r["value"], n))
    return out


def count_windows(clicks, idx, size_us):
    c = defaultdict(int)
    for row in clicks:
        k = row[idx] if idx is not None else None
        c[(k, window_start(row[1], size_us))] += 1
    return c


def click_report(lines):
    cl = parse_clicks(lines)
    out = []
    for (k, s), n in count_windows(cl, 2, 5_000_000).items():
        out.append(("user", k, s, s + 5_000_000, n))
    for (k, s), n in count_windows(cl, 3, 5_000_000).items():
        out.append(("article", k, s, s + 5_000_000, n))
    for (_, s), n in count_windows(cl, None, 10_000_000).items():
        out.append(("total", "全部", s, s + 10_000_000, n))
    return out


def sessions(clicks, idx, gap_us=10_000_000):
    by = defaultdict(list)
    for row in clicks:
        by[row[idx] if idx is not None else None].append(row[1])
    out = []
    for k, ts in by.items():
        ts.sort()
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last <= gap_us:
                last, n = t, n + 1
            else:
                out.append((k, start, last + gap_us, n))
                start = last = t
                n = 1
        out.append((k, start, last + gap_us, n))
    if idx is None:
        return [r[1:] for r in out]
    return out


# ----------------------------------------------------------------------------- sequences

def payments_kept(pay, need_key=True):
    return [r for r in pay if r["ts"] is not None and r["amount"] is not None and (r["account_id"] is not None or not need_key)]


def running_sum(pay):
    kept = sorted(payments_kept(pay, need_key=False), key=lambda r: (r["ts"], r["seq"]))
    tot, out = 0.0, []
    for r in kept:
        tot += r["amount"]
        out.append((r["seq"], r["ts"], r["amount"], tot))
    return out


def running_sum_by_account(pay):
    by = defaultdict(list)
    for r in payments_kept(pay):
        by[r["account_id"]].append(r)
    out = []
    for k, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        tot = 0.0
        for r in rs:
            tot += r["amount"]
            out.append((k, r["seq"], r["ts"], r["amount"], tot))
    return out


def fraud(pay, small=1.0, large=500.0, within_us=None):
    """The detector as a state machine: a flag set by a small payment, used by the next row."""
    by = defaultdict(list)
    for r in payments_kept(pay):
        by[r["account_id"]].append(r)
    out = []
    for k, rs in by.items():
        rs.sort(key=lambda r: (r["ts"], r["seq"]))
        flag = None
        for r in rs:
            if flag is not None and r["amount"] > large and (within_us is None or r["ts"] - flag["ts"] <= within_us):
                out.append((k, r["seq"], r["ts"], r["amount"], flag["seq"], flag["ts"], flag["amount"]))
            flag = r if r["amount"] < small else None
    return out


def parse_markers(lines):
    out = []
    for r in lines:
        if r["value"] is None:
            continue
        f = fields(r["value"])
        if not f:
            continue
        if len(f) == 2:
            out.append((r["line_id"], r["arrival_ts"], f[0], f[1]))
        else:
            out.append((r["line_id"], r["arrival_ts"], "-1", f[0]))
    return out


def durations(lines, timeout_us=None):
    """START/END as a state machine over each key's markers in arrival order."""
    by = defaultdict(list)
    for m in parse_markers(lines):
        by[m[2]].append(m)
    out = []
    for k, ms in by.items():
        ms.sort(key=lambda m: (m[1], m[0]))
        start = None
        for line_id, t, _, marker in ms:
            if marker == "START":
                start = (line_id, t)
            elif marker == "END" and start is not None:
                if timeout_us is None or t - start[1] <= timeout_us:
                    out.append((k, start[0], line_id, (t - start[1]) // 1000))
                start = None
    return out


# ----------------------------------------------------------------------------- spend

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?\Z")
_INT = re.compile(r"^[ \t]*([+-]?\d+)[ \t]*\Z")
BAD = object()


def _as_bigint(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return BAD
    if isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if not math.isfinite(v):
            return BAD
        n = int(v)
    elif isinstance(v, str):
        m = _INT.match(v)
        if not m:
            return BAD
        n = int(m.group(1))
    else:
        return BAD
    return n if -(2**63) <= n < 2**63 else BAD


def _as_time(v):
    if v is None:
        return None
    if not isinstance(v, str):
        return BAD
    m = _TIME.match(v)
    if not m:
        return BAD
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return BAD
    ms = int((frac or "0")[:3].ljust(3, "0"))
    return us(t) + ms * 1000


def decode(body):
    """(row, reason): row is (account_id, amount, transaction_time) or None."""
    if body is None or body == "":
        return None, "no_body"
    try:
        o = json.loads(body)
    except ValueError:
        return None, "bad_json"
    if not isinstance(o, dict):
        return None, "not_object"
    a, m, t = _as_bigint(o.get("account_id")), _as_bigint(o.get("amount")), _as_time(o.get("transaction_time"))
    if BAD in (a, m, t):
        return None, "bad_value"
    return (a, m, t), None


def decoded(polls):
    out = []
    for p in polls:
        row, _ = decode(p["body"])
        if row is not None:
            out.append((p["poll_id"], p["fetched_at"], *row))
    return out


def spend_report(dec, size_us=3_600_000_000):
    c = {}
    for _, _, a, m, t in dec:
        if a is None or t is None:
            continue
        k = (a, window_start(t, size_us))
        if k not in c:
            c[k] = None
        if m is not None:
            c[k] = (c[k] or 0) + m
    return [(a, s, v) for (a, s), v in c.items()]


def late(dec, delay_us=5_000_000, size_us=3_600_000_000):
    ordered = sorted(dec, key=lambda r: (r[1], r[0]))
    top, out = None, []
    for pid, _, a, m, t in ordered:
        if a is not None and t is not None and top is not None:
            wm = top - delay_us
            if window_start(t, size_us) + size_us <= wm:
                out.append((pid, a, m, t, wm))
        if t is not None:
            top = t if top is None else max(top, t)
    return out
