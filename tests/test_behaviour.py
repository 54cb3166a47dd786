"""Reports on readers, runs, fraud cases and lateness, compared with plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from rillet.operators import readers, sequences
from rillet.plans import clicks, markers
from rillet.sources.tables import load


def clicks_per_user(d):
    by = defaultdict(list)
    for line_id, t, user, article in sorted(set(brute.parse_clicks(brute.rows(d, "click_lines"))), key=lambda r: (r[1], r[0])):
        by[user].append((t, article))
    return by


@pytest.mark.parametrize("rows_per_bucket", [200_000, 5])
def test_reading_paths(spark, odd, rows_per_bucket):
    moves, users = Counter(), defaultdict(set)
    for user, rows in clicks_per_user(odd).items():
        for (before, a), (t, b) in zip(rows, rows[1:], strict=False):
            if t - before <= 1_800_000_000:
                moves[a, b] += 1
                users[a, b].add(user)
    got = readers.reading_paths(clicks.parse_clicks(spark, odd), rows_per_bucket=rows_per_bucket)
    assert brute.same(brute.collect(got), [(*k, n, len(users[k])) for k, n in moves.items()])


def test_retention(spark, odd):
    def monday(t):
        day = (brute.EPOCH + dt.timedelta(microseconds=t)).date()
        return day - dt.timedelta(days=day.weekday())

    counts = Counter()
    for rows in clicks_per_user(odd).values():
        weeks = sorted({monday(t) for t, _ in rows})
        counts.update((weeks[0], (week - weeks[0]).days // 7) for week in weeks)
    got = {(r.first_week, r.weeks_later): (r.readers, r.share) for r in clicks.reader_retention_job(spark, odd).collect()}
    assert got == {k: (n, n / counts[k[0], 0]) for k, n in counts.items()}


@pytest.mark.parametrize("rows_per_bucket", [200_000, 2])
def test_run_times(spark, odd, rows_per_bucket):
    rows = brute.rows(odd, "marker_lines")
    starts = Counter(key for _, key in {(m[0], m[2]) for m in brute.parse_markers(rows) if m[3] == "START"})
    took = defaultdict(list)
    for key, _, _, ms in brute.durations(rows):
        took[key].append(ms)
    exp = []
    for key, n in starts.items():
        ms = sorted(took[key])
        exp.append((key, len(ms), n - len(ms), *((ms[-(-len(ms) * p // 100) - 1] if ms else None) for p in (50, 95, 100))))
    marks = markers.parse_markers(spark, odd)
    got = sequences.run_times(marks.filter("marker = 'START'").dropDuplicates(["line_id"]), sequences.durations(marks), rows_per_bucket)
    assert brute.same(brute.collect(got), exp) and brute.same(brute.collect(markers.run_times_report_job(spark, odd)), exp)
