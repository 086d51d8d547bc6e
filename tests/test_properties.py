"""Properties of the upsert: sequential batches equal one batch of their latest rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shiftledger.operators.changes import latest_batch, upsert_state
from tests.helpers import as_sorted

SCHEMA = "id BIGINT, amount BIGINT, load_date DATE, file_name STRING, line_no BIGINT"

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 3))),
    min_size=0,
    max_size=6,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=st.dictionaries(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), max_size=5), batches=st.lists(rows, min_size=1, max_size=3))
def test_batches_in_turn_equal_one_batch(spark, stored, batches):
    import datetime as dt

    existing = spark.createDataFrame(sorted(stored.items()), "id BIGINT, amount BIGINT")
    staged = []
    for day, batch in enumerate(batches):
        for line, (key, amount) in enumerate(batch, start=2):
            staged.append((key, amount, dt.date(2024, 1, 1 + day), f"f{day}.csv", line))
    state = existing
    for day in range(len(batches)):
        day_rows = [r for r in staged if r[2] == dt.date(2024, 1, 1 + day)]
        batch = latest_batch(spark.createDataFrame(day_rows, SCHEMA), "id", ["id", "amount"])
        # Small test rows: collecting each state keeps the plans short.
        state = spark.createDataFrame(upsert_state(state, batch, "id").collect(), "id BIGINT, amount BIGINT")
    once = upsert_state(existing, latest_batch(spark.createDataFrame(staged, SCHEMA), "id", ["id", "amount"]), "id")
    assert as_sorted(state.collect()) == as_sorted(once.collect())
    # Applying the same combined batch again changes nothing.
    again = upsert_state(once, latest_batch(spark.createDataFrame(staged, SCHEMA), "id", ["id", "amount"]), "id")
    assert as_sorted(again.collect()) == as_sorted(once.collect())
