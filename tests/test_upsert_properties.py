"""Properties of keyed writes on small random tables."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lapse.operators.merge import latest_per_key, upsert_domains
from lapse.operators.records import make_domains, snapshot
from lapse.schema import conform_domains

names = st.sampled_from(["a.com", "A.com", "b.net", "c.org", "", "d\t.com", "é.com"])
scans = st.lists(st.tuples(st.integers(0, 50), names, st.booleans() | st.none(), st.floats(-2, 9) | st.none()), max_size=12,
                 unique_by=lambda t: t[0])
targets = st.lists(st.tuples(names, st.booleans() | st.none(), st.booleans() | st.none()), max_size=6, unique_by=lambda t: t[0])


def as_rows(df):
    return sorted((r.name, r.id, r.available, r.valid, None if r.page_rank is None else str(r.page_rank), r.censored) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(t=targets, s=scans)
def test_upsert_idempotent_unique_and_order_free(spark, t, s):
    target = conform_domains(
        spark.createDataFrame([(i, n, a, v) for i, (n, a, v) in enumerate(t)], "id long, name string, available boolean, valid boolean")
    )
    sc = spark.createDataFrame(s, "seq long, name string, available boolean, page_rank double")
    batch = make_domains(latest_per_key(sc, "name", ["seq"], ["available", "page_rank"]), "available", "page_rank")
    once = upsert_domains(snapshot(target), batch)
    rows = as_rows(once)
    assert len({r[0] for r in rows}) == len(rows)
    assert as_rows(upsert_domains(once, batch)) == rows
    shuffled = make_domains(
        latest_per_key(sc.repartition(3).sortWithinPartitions("name"), "name", ["seq"], ["available", "page_rank"]),
        "available", "page_rank",
    )
    assert as_rows(upsert_domains(snapshot(target.repartition(2)), shuffled)) == rows
    winners = {}
    for seq, n, a, r in s:
        if n not in winners or seq > winners[n][0]:
            winners[n] = (seq, a)
    got = {r[0]: r[2] for r in rows}
    assert all(got[n] == a for n, (_, a) in winners.items())
