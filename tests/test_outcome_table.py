"""The current-outcome table and its rates after merges in any order, with repeats.  All lines are made up."""

import datetime as dt
import os
import random

import pytest

from returnlens.operators.known_rates import attach_known_rates
from returnlens.sources.tables import FORWARD_REPORTS
from returnlens.streaming.outcomes import OutcomeTable, group_counts, latest_per_key, start_outcome_merge

START = dt.datetime(2023, 5, 1)


def lines(seed, count=400):
    rng = random.Random(seed)
    for _ in range(count):
        key, hour = rng.randrange(90), rng.randrange(500)
        own = random.Random(key * 1000 + hour)  # lines equal in key and time are equal
        yield ("2023-05-01", f"{key}_1", own.choice(["Shipped", "Delivered", "RTO", "Return", "Lost", None]), own.choice(["goa", " Goa", "delhi", None]),
               own.choice(["403001", "3001", "110001", None]), 1.5, own.choice([100.0, None]), 0.0, 100.0, START + dt.timedelta(hours=hour))


def as_stated(df):
    return {(r.group_type, r.group_key): (r.orders, r.returns) for r in group_counts(df).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_merges_equal_the_rule_applied_once(spark, tmp_path, seed):
    rows = list(lines(seed))
    table = OutcomeTable(spark, str(tmp_path), parts=4)
    assert table.outcomes().count() == 0 and table.return_rates().count() == 0
    batches = [rows[300:], rows[:100], rows[100:300], rows[:100], []]
    for k, batch in enumerate(batches):
        table.merge(spark.createDataFrame(batch, FORWARD_REPORTS))
        so_far = latest_per_key(spark.createDataFrame([r for b in batches[:k + 1] for r in b], FORWARD_REPORTS))
        assert sorted(map(tuple, table.outcomes().collect()), key=repr) == sorted(map(tuple, so_far.collect()), key=repr)
        assert {(r.group_type, r.group_key): (r.orders, r.returns) for r in table.return_rates().collect()} == as_stated(so_far)


def test_small_batch_leaves_other_parts_alone(spark, tmp_path):
    table = OutcomeTable(spark, str(tmp_path), parts=16)
    table.merge(spark.createDataFrame(list(lines(3)), FORWARD_REPORTS))
    before = {f for r, _, files in os.walk(tmp_path) for f in files if "outcomes-" in r}
    table.merge(spark.createDataFrame(list(lines(4, 1)), FORWARD_REPORTS))
    new = [r for r, _, files in os.walk(tmp_path) if "part=" in r and any(f.endswith(".parquet") and f not in before for f in files)]
    assert len(new) == 1


def test_unfinished_merge_never_happened(spark, tmp_path, monkeypatch):
    rows = list(lines(5))
    table = OutcomeTable(spark, str(tmp_path), parts=4)
    table.merge(spark.createDataFrame(rows[:200], FORWARD_REPORTS))
    expected = sorted(map(tuple, table.outcomes().collect()), key=repr), as_stated(table.outcomes())
    with monkeypatch.context() as broken:
        broken.setattr("returnlens.streaming.outcomes.group_counts", lambda rows: 1 / 0)  # the new outcomes are written by then
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame(rows[200:], FORWARD_REPORTS))
    assert (sorted(map(tuple, table.outcomes().collect()), key=repr), as_stated(table.outcomes())) == expected


def test_stream_restarts(spark, tmp_path):
    rows = list(lines(6))
    source, folder, checkpoint = (str(tmp_path / p) for p in ("source", "table", "checkpoint"))
    for k, batch in enumerate([rows[200:], rows[:200], rows[:50]]):
        spark.createDataFrame(batch, FORWARD_REPORTS).coalesce(2).write.parquet(f"{source}/{k}")
        start_outcome_merge(spark, f"{source}/*", folder, checkpoint, max_files_per_trigger=1, parts=4).awaitTermination()
    once = latest_per_key(spark.createDataFrame(rows, FORWARD_REPORTS))
    assert sorted(map(tuple, OutcomeTable(spark, folder, 4).outcomes().collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_rates_know_only_earlier_reports(spark):
    rng = random.Random(8)
    rows = [(k, rng.choice(["a", "b", None]), rng.choice([None, *(dt.date(2023, 5, d) for d in range(1, 9))]),
             dt.datetime(2023, 5, rng.randrange(1, 9), rng.choice([0, 12]), tzinfo=dt.timezone.utc), rng.randrange(2)) for k in range(300)]
    schema = "id long, key string, order_day date, updated_at timestamp, is_rto int"
    group = [("key", "rate", "n")]
    found = {r.id: (r.rate, r.n) for r in attach_known_rates(spark.createDataFrame(rows, schema).repartition(3), groups=group).collect()}
    assert len(found) == len(rows)
    for k, key, day, _, _ in rows:
        known = [label for _, other, _, at, label in rows if day and key is not None and other == key and at.date() < day]
        expected = (None, None) if key is None or day is None else (sum(known) / len(known) if known else None, len(known))
        assert found[k] == pytest.approx(expected)
    changed = [r if r[3].day < 5 else (*r[:4], 1 - r[4]) for r in rows]
    later = {r.id: (r.rate, r.n) for r in attach_known_rates(spark.createDataFrame(changed, schema), groups=group).collect()}
    assert all(later[r[0]] == found[r[0]] for r in rows if r[2] and r[2].day <= 5)
