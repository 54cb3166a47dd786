"""Reports over the jobs' own inputs, compared with plain Python."""

import brute
from rillet.operators import keywords
from rillet.plans import spend, text
from rillet.sources.tables import KEYWORD_UPDATES, load


def ordered_updates(d):
    seen = {r["update_id"]: r for r in brute.rows(d, "keyword_updates")}
    return sorted(seen.values(), key=lambda r: (r["arrival_ts"], r["seq"], r["update_id"]))


def test_current_keyword(spark, odd):
    last = ordered_updates(odd)[-1]
    (got,) = brute.collect(text.keyword_updates_current(spark, odd))
    assert got == (last["keyword"], last["update_id"], last["arrival_ts"])
    none = keywords.current_keyword(spark.createDataFrame([], KEYWORD_UPDATES)).collect()
    assert [tuple(r) for r in none] == [("java", None, None)]


def test_keyword_effects(spark, odd):
    updates = ordered_updates(odd)
    starts = [None, *[u["arrival_ts"] for u in updates]]
    words = ["java", *[u["keyword"] for u in updates]]
    lines = [r for r in brute.rows(odd, "text_lines") if r["value"] is not None]
    held = [max(i for i, start in enumerate(starts) if start is None or start <= r["arrival_ts"]) for r in lines]
    exp = [(i, None if not i else updates[i - 1]["update_id"], words[i], starts[i], starts[i + 1] if i + 1 < len(starts) else None,
            held.count(i), sum(p == i and words[i] is not None and words[i] in r["value"] for p, r in zip(held, lines)))
           for i in range(len(starts))]
    got = text.keyword_effect_report(spark, odd)
    assert brute.same(brute.collect(got), exp)
    assert sum(r[-1] for r in exp) == text.dynamic_keyword_filter(spark, odd).count()


def test_spend_corrections_turn_the_streamed_report_into_the_full_one(spark, odd):
    decoded = brute.decoded(brute.rows(odd, "spend_polls"))
    late = {r[0] for r in brute.late(decoded)}
    full = {r[:2]: r[2] for r in brute.spend_report(decoded)}
    streamed = {r[:2]: r[2] for r in brute.spend_report([r for r in decoded if r[0] not in late])}
    got = brute.collect(spend.spend_corrections_job(spark, odd))
    assert sum(r[2] for r in got) == len(brute.late(decoded))
    assert all(r[3] == streamed.get(r[:2]) and r[2] > 0 for r in got)
    assert streamed | {r[:2]: r[4] for r in got} == full


def test_ledger_takes_each_transaction_once_in_any_order(spark, odd, tmp_path):
    groups = {}
    for r in brute.decoded(brute.rows(odd, "spend_polls")):
        if None not in r[2:5]:
            groups.setdefault((r[2], r[4], r[3]), []).append((r[1], r[0]))
    exp = [(*k, len(v), min(v)[1], min(v)[0]) for k, v in groups.items()]
    polls = load(spark, odd, "spend_polls")
    for part in (polls.filter("poll_id % 3 = 1"), polls.filter("poll_id % 3 != 1"), polls):
        ledger = spend.take_in_polls(part, str(tmp_path))
    assert brute.same(brute.collect(ledger), exp)
    taken = spark.read.parquet(f"{tmp_path}/polls")
    assert taken.count() == polls.count() == taken.filter("reason is not null").count() + sum(r[3] for r in exp)
