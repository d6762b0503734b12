from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators.merge import upsert

SCHEMA = "ID bigint, NAME string, COUNTRY string, EVENT_TYPE string, EVENT_DATE date, EVENT_METADATA variant"
TEXT_SCHEMA = "ID bigint, NAME string, COUNTRY string, EVENT_TYPE string, EVENT_DATE date, META string"

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
rows = st.tuples(keys, st.sampled_from(["a", "b", None]), st.sampled_from(["DE", "US", None]))


def frame(spark, data):
    raw = spark.createDataFrame([(k, n, c, "signup", None, None) for k, n, c in data], TEXT_SCHEMA)
    return raw.selectExpr("ID", "NAME", "COUNTRY", "EVENT_TYPE", "EVENT_DATE", "try_parse_json(META) AS EVENT_METADATA")


def model(target, batch):
    keys_in = {r[0] for r in batch if r[0] is not None}
    return [r for r in target if r[0] is None or r[0] not in keys_in] + list(batch)


def as_counter(df):
    return Counter((r["ID"], r["NAME"], r["COUNTRY"]) for r in df.collect())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(rows, max_size=8), batch=st.lists(rows, max_size=6, unique_by=lambda r: r[0] if r[0] is not None else object()))
def test_upsert_matches_a_list_model_and_replays_cleanly(spark, target, batch):
    once = upsert(frame(spark, target), frame(spark, batch))
    want = model(target, batch)
    assert as_counter(once) == Counter(want)
    twice = upsert(once, frame(spark, batch))
    nulls = [r for r in batch if r[0] is None]
    assert as_counter(twice) == Counter(want) + Counter(nulls)
