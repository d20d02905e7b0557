import numpy as np

from boxoffice.llm.vector_links import linked_vectors, needed_collisions


def brute(vectors):
    """Links and components by comparing all pairs."""
    n = len(vectors)
    ok = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in vectors]
    links = {i: set() for i in range(n)}
    for i in range(n):
        for j in range(i):
            if ok[i] and ok[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.float32(vectors[i]).astype(float), np.float32(vectors[j]).astype(float)
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= .9:
                    links[i].add(j), links[j].add(i)
    least = list(range(n))
    for _ in range(n):
        least = [min([least[i], *(least[j] for j in links[i])]) for i in range(n)]
    return {i: (len(links[i]), least[i]) for i in range(n)}


def test_links_match_comparing_all_pairs(spark):
    r = np.random.default_rng(3)
    rows = []
    for spread in (0.02, 0.03, 0.045, 0.0595):
        for centre in r.standard_normal((15, 32)):
            near = centre / np.linalg.norm(centre) + r.standard_normal((6, 32)) * spread
            rows += [list(map(float, x * r.uniform(.01, 100))) for x in near]
    rows += [rows[0], rows[0], None, [], [0.0] * 32, [float("nan")] * 32, [1.0, None], [float("inf")] + [1.0] * 31,
             [1.0, 2.0], [2.0, 4.01], [-1.0, -2.0], [3.0], [5.0], [-2.0]]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(rows)], "vec_id bigint, embedding array<float>, node int, size string")
    got = {x.vec_id: (x.n_links, x.component_id) for x in linked_vectors(table).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= .97 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= .97 * len(want)
    assert [got[i] for i in range(len(rows) - 12, len(rows))] == [want[i] for i in range(len(rows) - 12, len(rows))]


def test_empty_table_and_calibration(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
    assert 1 <= needed_collisions(64, 16384, .9, .87) <= needed_collisions(64, 16384, .99, .87)
