import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import brute
from rillet.operators import spend
from rillet.plans import accounts, spend as spend_plans
from rillet.sources.tables import SPEND_POLLS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def polls(spark, bodies):
    return spark.createDataFrame(
        [(i, "http://x.test/out", T0 + dt.timedelta(seconds=i), 200, b) for i, b in enumerate(bodies)], SPEND_POLLS)


# Made-up response bodies for the test, one per decoding rule.
BODIES = [
    ('{"account_id":1,"amount":10,"transaction_time":"2024-01-01 10:00:00.123"}', (1, 10, "2024-01-01 10:00:00.123"), None),
    ('{"account_id":1,"extra":true}', (1, None, None), None),
    ('{}', (None, None, None), None),
    ('{"account_id": 2, "amount": " 60 ", "transaction_time": "2024-01-01 10:00:00"}', (2, 60, "2024-01-01 10:00:00"), None),
    ('{"account_id": 2, "amount": -3.9, "transaction_time": "2024-01-01 10:00:00.9"}', (2, -3, "2024-01-01 10:00:00.900"), None),
    ('{"account_id": 2, "amount": 5, "transaction_time": "2024-01-01 10:00:00.123456789"}', (2, 5, "2024-01-01 10:00:00.123"), None),
    ('{\n  "account_id": 3,\n  "amount": null\n}', (3, None, None), None),
    ('{"Account_Id": 3, "amount": 1}', (None, 1, None), None),
    ('oops', None, "bad_json"),
    ('', None, "no_body"),
    (None, None, "no_body"),
    ('[{"account_id": 1}]', None, "not_object"),
    ('"text"', None, "not_object"),
    ('{"account_id": 1, "amount": 2, "transaction_time": "2024-01-01 1', None, "bad_json"),
    ('{"account_id": 1, "transaction_time": "2024-01-01T10:00:00.000"}', None, "bad_value"),
    ('{"account_id": 1, "transaction_time": "2024-01-01 10:00:00.000Z"}', None, "bad_value"),
    ('{"account_id": 1, "amount": "12.5"}', None, "bad_value"),
    ('{"account_id": 1, "amount": true}', None, "bad_value"),
    ('{"account_id": 99999999999999999999999}', None, "bad_value"),
    ('{"account_id": 1, "transaction_time": "2024-02-30 10:00:00"}', None, "bad_value"),
    ('<html><body>Service Unavailable</body></html>', None, "bad_json"),
    ('{"note": "über café 收款", "amount": 4}', (None, 4, None), None),
]


def test_decode_rules(spark):
    df = polls(spark, [b for b, _, _ in BODIES])
    got = {r.poll_id: r for r in spend.decode_transactions(df).collect()}
    reasons = {r.poll_id: r.reason for r in spend.poll_quarantine(df).collect()}
    for i, (body, want, reason) in enumerate(BODIES):
        assert brute.decode(body)[1] == reason, body
        if want is None:
            assert i not in got and reasons.get(i) == reason, body
            continue
        assert i not in reasons, body
        r = got[i]
        when = None if want[2] is None else dt.datetime.fromisoformat(want[2])
        have = None if r.transaction_time is None else r.transaction_time.replace(tzinfo=None)
        assert (r.account_id, r.amount, have) == (want[0], want[1], when), body


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_spend_queries_match_brute(spark, request, table):
    d = request.getfixturevalue(table)
    p = brute.rows(d, "spend_polls")
    dec = brute.decoded(p)
    assert brute.same(brute.collect(spend_plans.decode_json(spark, d)), dec)
    q = [(r["poll_id"], r["status"], brute.decode(r["body"])[1]) for r in p if brute.decode(r["body"])[1]]
    assert brute.same(brute.collect(spend_plans.poll_quarantine(spark, d)), q)
    report = brute.spend_report(dec)
    assert brute.same(brute.collect(spend_plans.spend_report(spark, d)), report)
    assert brute.same(brute.collect(spend_plans.spend_by_hour(spark, d)), report)
    assert brute.same(brute.collect(spend_plans.watermark_late_data(spark, d)), brute.late(dec))


@pytest.mark.parametrize("rows_per_bucket", [25, 1_000_000])
def test_late_rows_split_matches_brute(spark, odd, rows_per_bucket):
    dec = spend_plans.decode_json(spark, odd)
    late = spend.late_rows(dec, rows_per_bucket=rows_per_bucket).select(
        "poll_id", "account_id", "amount", "transaction_time", "watermark")
    assert brute.same(brute.collect(late), brute.late(brute.decoded(brute.rows(odd, "spend_polls"))))
    on_time = spend.on_time_rows(dec, rows_per_bucket=rows_per_bucket)
    assert on_time.count() + late.count() == spend.reportable(dec).count()


def test_spend_report_golden(spark):
    tx = spark.createDataFrame([
        (1, 10, dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)),
        (1, 20, dt.datetime(2024, 1, 1, 10, 59, 59, 999000, tzinfo=dt.timezone.utc)),
        (1, 5, dt.datetime(2024, 1, 1, 11, 0, 0, tzinfo=dt.timezone.utc)),
        (2, 7, dt.datetime(2024, 1, 1, 10, 30, tzinfo=dt.timezone.utc)),
        (2, -2, dt.datetime(2024, 1, 1, 10, 45, tzinfo=dt.timezone.utc)),
        (3, None, dt.datetime(2024, 1, 1, 10, 45, tzinfo=dt.timezone.utc)),
    ], "account_id long, amount long, transaction_time timestamp")
    got = sorted((r.account_id, r.log_ts.hour, r.amount) for r in spend.spend_report(tx).collect())
    assert got == [(1, 10, 30), (1, 11, 5), (2, 10, 5), (3, 10, None)]


def test_report_bodies(spark, odd):
    rows = spend_plans.spend_report_bodies(spark, odd).collect()
    amounts = {(r.account_id, r.log_ts): r.amount for r in spend_plans.spend_report(spark, odd).collect()}
    assert len(rows) == len(amounts)
    for r in rows:
        body = json.loads(r.body)
        assert body["account_id"] == r.account_id
        assert body["log_ts"] == r.log_ts.strftime("%Y-%m-%d %H:%M:%S")
        assert body.get("amount") == amounts[(r.account_id, r.log_ts)]


def test_encode_golden(spark):
    df = spark.createDataFrame(
        [(True, 7, "x", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc), None, None)],
        "b boolean, i int, s string, d date, t timestamp, m decimal(5,2), n int",
    ).withColumn("m", F.lit(1.5).cast("decimal(5,2)"))
    body = df.select(spend.json_codec.encode(df).alias("j")).first().j
    assert json.loads(body) == {"b": 1, "i": 7, "s": "x", "d": "2024-01-02", "t": "2024-01-02 03:04:05", "m": 1.50}
    assert '"m":1.50' in body


def test_encode_rejects_nested_columns(spark):
    df = spark.createDataFrame([(1, ["a"])], "k long, tags array<string>")
    with pytest.raises(TypeError, match="tags"):
        accounts.encode_accounts(df)


def test_encode_accounts_matches_rules(spark, odd):
    exp = {}
    for r in brute.rows(odd, "accounts"):
        o = {}
        for k, v in r.items():
            if k == "tags" or v is None:
                continue
            if isinstance(v, bool):
                v = int(v)
            elif k == "updated_at":
                v = (brute.EPOCH + dt.timedelta(microseconds=v)).strftime("%Y-%m-%d %H:%M:%S")
            elif isinstance(v, dt.date):
                v = v.isoformat()
            elif k == "credit_limit":
                v = float(v)
            o[k] = v
        exp[r["account_id"]] = o
    got = {r.account_id: json.loads(r.body) for r in accounts.encode_json(spark, odd).collect()}
    assert got == exp


def test_poll_health_matches_brute(spark, odd):
    from collections import defaultdict

    from rillet.plans import spend as plans

    c = defaultdict(lambda: [0] * 8)
    for p in brute.rows(odd, "spend_polls"):
        k = (p["endpoint"], p["fetched_at"] - p["fetched_at"] % 3_600_000_000)
        _, reason = brute.decode(p["body"])
        row = c[k]
        row[0] += 1
        row[1] += p["status"] is None
        row[2] += p["status"] is not None and not 200 <= p["status"] <= 299
        row[3] += reason is None
        for i, r in enumerate(("no_body", "bad_json", "not_object", "bad_value")):
            row[4 + i] += reason == r
    exp = [(e, s, s + 3_600_000_000, *v) for (e, s), v in c.items()]
    assert brute.same(brute.collect(plans.poll_health(spark, odd)), exp)


def test_text_after_the_object_makes_a_body_invalid(spark):
    from rillet.functions import json_codec

    # Made-up bodies with the reason each is refused for.
    good = '{"account_id": 1, "amount": 2, "transaction_time": "2026-03-02 10:00:00.5"}'
    cases = [(good, None), (f" \n{good}\n ", None), (good + " trailing", "bad_json"), (good + good, "bad_json"), (f"{good},{good}", "bad_json"),
             (good + "]", "bad_json"), (good + ",0", "bad_json"), (good + ",0],[1", "bad_json"), (good + ',"b":0}', "bad_json"),
             ('{"account_id": 1, "tags": ["],[", [1]]}', None), ("[]", "not_object"), ("null", "not_object"), ("", "no_body"),
             ('{"transaction_time": "2026-03-02 10:00:00\\n"}', "bad_value"), ('{"account_id": "7\\n"}', "bad_value"), ("{}", None)]
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(cases)], "i int, body string")
    got = {r.i: r[json_codec.REASON] for r in json_codec.decode(df, "body", spend.TRANSACTION).collect()}
    assert [got[i] for i in range(len(cases))] == [reason for _, reason in cases]


@pytest.mark.parametrize("rows_per_bucket", [200_000, 3])
def test_first_over_limit(spark, odd, rows_per_bucket):
    from rillet.operators import spend as operators
    from rillet.plans import spend as plans_spend

    limits = {r["account_id"]: r["credit_limit"] for r in brute.rows(odd, "accounts") if r["credit_limit"] is not None}
    spends, exp = {}, {}
    known = {(a, x, t) for _, _, a, x, t in brute.decoded(brute.rows(odd, "spend_polls")) if None not in (a, x, t)}
    # The given limits are high; a hundredth of them is exceeded more often.
    for account, amount, t in sorted(known, key=lambda r: (r[2], -r[1])):
        month = (brute.EPOCH + dt.timedelta(microseconds=t)).date().replace(day=1)
        spends.setdefault((account, month), {}).setdefault(t, 0)
        spends[account, month][t] += amount
    for (account, month), instants in spends.items():
        total = 0
        for t in sorted(instants):
            total += instants[t]
            if account in limits and total > limits[account] / 100:
                exp[account, month] = (account, month, t, total)
                break
    accounts_table = spark.read.parquet(f"{odd}/accounts.parquet").selectExpr("account_id", "credit_limit / 100 AS credit_limit")
    got = operators.first_over_limit(plans_spend.decode_json(spark, odd), accounts_table, rows_per_bucket)
    assert exp and brute.same(brute.collect(got.drop("credit_limit")), list(exp.values()))
