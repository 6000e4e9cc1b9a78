import numpy as np
import pytest

from ledgerline.llm import code_search, common, nearest


@pytest.fixture
def vectors(spark):
    """Made-up vectors: two clusters, many copies of one vector, and rows that can't be compared."""
    random = np.random.default_rng(6)
    points = np.concatenate([random.normal(0, 1, (250, 8)), random.normal(5, 1, (250, 8)), np.ones((60, 8))])
    rows = [(i, [float(x) for x in p.astype(np.float32)]) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] + [1.0] * 7),
           (1004, [float("inf")] * 8), (None, [1.0] * 8), (3, rows[3][1]), (1005, [1.0, 2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), dict(rows)


@pytest.mark.parametrize("block", [16_384, 100])
def test_nearest_vectors_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(common, "BLOCK_ROWS", block)
    table, points = vectors
    found = nearest.nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    ids, matrix = np.array(list(points)), np.array(list(points.values()), float)
    for query in range(0, 560, 20):
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(axis=1))
        others = [i for i in np.lexsort((ids, distance)) if i != query][:5]
        assert [got.pop((query, rank + 1)) for rank in range(5)] == [(i, distance[i]) for i in others]
    assert not got


def test_hilbert_neighbours_are_adjacent_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = nearest.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [16_384, 100])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(common, "BLOCK_ROWS", block)
    random = np.random.default_rng(7)
    codes = random.integers(0, 1 << 62, 400, dtype=np.int64)
    codes[100:160] = codes[0]
    codes[200:260] = codes[1] ^ (1 << random.integers(0, 62, 60))
    rows = [(i, int(c)) for i, c in enumerate(codes)]
    table = spark.createDataFrame(rows + [(None, 5), (900, None), (7, int(codes[7]))], "vec_id long, code long")
    found = code_search.nearest_codes(table, table.where("vec_id % 20 = 0"), k=6)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.distance) for r in found.collect()}
    for query in range(0, 400, 20):
        best = sorted((bin(int(c) ^ int(codes[query])).count("1"), i) for i, c in rows if i != query)[:6]
        assert [got.pop((query, rank + 1)) for rank in range(6)] == [(i, d) for d, i in best]
    assert not got


def test_empty_tables(vectors):
    table, _ = vectors
    none = table.where("vec_id < 0")
    assert nearest.nearest_vectors(none, none).collect() == []
    codes = code_search.sign_codes(none)
    assert code_search.nearest_codes(codes, codes).collect() == []
    assert code_search.sign_codes(table).where("vec_id = 1000").collect() == []


def test_vectors_longer_than_a_code_are_refused(spark):
    table = spark.createDataFrame([(1, [1.0] * 64)], "vec_id long, embedding array<float>")
    assert [r.code for r in code_search.sign_codes(table).collect()] == [-1]
    longer = spark.createDataFrame([(1, [1.0] * 65)], table.schema)
    with pytest.raises(Exception, match="65 components"):
        code_search.sign_codes(longer).collect()
