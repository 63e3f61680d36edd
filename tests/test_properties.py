"""Properties checked on small generated inputs."""

import math
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyscout.config import Scoring
from keyscout.operators import scoring
from keyscout.plans.store import upsert_changed

OLD = datetime(2025, 7, 1, tzinfo=timezone.utc)
NEW = datetime(2026, 7, 2, tzinfo=timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.integers(0, 3))
tables = st.dictionaries(st.integers(0, 8), st.tuples(values, values), max_size=8)


def _model(target: dict, source: dict) -> dict:
    out = {k: (a, b, OLD) for k, (a, b) in target.items()}
    for k, (a, b) in source.items():
        if k not in target or target[k] != (a, b):
            out[k] = (a, b, NEW)
    return out


@SETTINGS
@given(target=tables, source=tables)
def test_upsert_matches_model_and_is_idempotent(spark, target, source):
    ddl = "k bigint, a bigint, b bigint, load_ts timestamp"
    t = spark.createDataFrame([(k, a, b, OLD) for k, (a, b) in target.items()], ddl)
    s = spark.createDataFrame([(k, a, b, NEW) for k, (a, b) in source.items()], ddl)
    once = upsert_changed(t, s, ["k"], ["a", "b"])
    got = {r["k"]: (r["a"], r["b"], r["load_ts"].replace(tzinfo=timezone.utc)) for r in once.collect()}
    assert got == _model(target, source)
    twice = upsert_changed(once, s, ["k"], ["a", "b"]).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once.collect()))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3_000_000)), st.integers(1, 40),
                               st.integers(0, 1), st.one_of(st.none(), st.floats(0, 5))), min_size=1, max_size=10))
def test_scores_bounded_and_monotone(spark, rows):
    df = spark.createDataFrame(rows, "rows bigint, links bigint, name bigint, ratio double")
    more = spark.createDataFrame([(r, n + 1, m, (x or 0) + 0.5) for r, n, m, x in rows],
                                 "rows bigint, links bigint, name bigint, ratio double")
    base = [r["score"] for r in scoring.lookup_score(df, scoring=Scoring()).collect()]
    bigger = [r["score"] for r in scoring.lookup_score(more, scoring=Scoring()).collect()]
    assert all(0.0 <= v <= 1.0 + 1e-12 and not math.isnan(v) for v in base)
    assert all(b >= a - 1e-12 for a, b in zip(base, bigger))
