import random

from boxoffice.operators.ordering import with_last_known


def test_matches_walking_through_sorted_rows(spark):
    r = random.Random(4)
    # One key holds most rows, and most of them know nothing, so values carry over many ranges.
    rows = [(r.choice(["hot"] * 8 + ["a", "z", None]), i, i if r.random() < .02 else None) for i in range(3000)]
    known, want = {}, {}
    for key, at, value in rows:
        known[key] = value if value is not None else known.get(key)
        want[at] = known[key]
    table = spark.createDataFrame(r.sample(rows, len(rows)), "k string, at int, value int").repartition(7)
    got = with_last_known(table, ["k"], ["at"], "value", "latest")
    assert got.columns == ["k", "at", "value", "latest"]
    assert {x["at"]: x.latest for x in got.collect()} == want
    assert with_last_known(table.limit(0), ["k"], ["at"], "value", "latest").collect() == []
