import numpy as np
import pytest

from stylestream.llm import vector_links


def expected(vectors: dict, cosine: float = 0.95) -> dict:
    """Compare all pairs."""
    usable = {k: np.array(v, float) for k, v in vectors.items() if v is not None and len(v) and None not in list(v) and np.isfinite(np.array(v, float)).all() and np.any(v)}
    out = {k: [0, k] for k in vectors}
    for length in {len(v) for v in usable.values()}:
        keys = [k for k, v in usable.items() if len(v) == length]
        m = np.stack([usable[k] / np.linalg.norm(usable[k]) for k in keys])
        near = m @ m.T >= cosine
        root = np.array(keys)
        while True:
            least = np.array([root[row].min() for row in near])
            if (least == root).all():
                break
            root = least
        for k, row, r in zip(keys, near, root):
            out[k] = [int(row.sum()) - 1, int(r)]
    return out


def found(table) -> dict:
    rows = vector_links.similar_vectors(table).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows) and len({r.vec_id for r in rows}) == len(rows)
    return {r.vec_id: [r.n_links, r.component_id] for r in rows}


def test_stored_tables_equal_comparing_all_pairs(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        table = spark.read.parquet(f"{folder}/embeddings.parquet")
        assert found(table) == expected({r.vec_id: r.embedding for r in table.collect()})


def test_odd_vectors_copies_and_a_chain(spark, monkeypatch):
    pick = np.random.default_rng(2)
    turned = [[float(np.cos(a)), float(np.sin(a)), 0.0] for a in np.arange(0, 1.2, 0.2)]
    rows = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0], [5.0], *turned, turned[0], turned[0]]
    rows += (np.ones(16) + pick.normal(0, 0.05, (60, 16))).tolist()
    table = spark.createDataFrame(list(enumerate(rows, 5)), "vec_id long, embedding array<double>")
    whole = expected(dict(enumerate(rows, 5)))
    assert found(table) == whole
    monkeypatch.setattr(vector_links, "GROUP_VECTORS", 20)
    assert found(table) == whole
    assert found(table.limit(0)) == {}


def test_rows_without_key_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (None, [1.0, 0.0]), (2, [1.0, 0.01]), (None, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    links = vector_links.similar_vectors(table).collect()
    assert sorted(map(str, map(tuple, links))) == ["(1, 1, 1, True)", "(2, 1, 1, False)", "(None, 0, None, True)", "(None, 0, None, True)"]


@pytest.mark.parametrize(("dimensions", "n"), [(64, 10_000), (768, 1_000_000)])
def test_pairs_at_the_threshold_share_a_direction(dimensions, n):
    filters = vector_links.fit_filters(n, dimensions, 0.95)
    x, y = vector_links.pairs_at(0.95, dimensions, 1000, 99)
    a, b = ({(int(i), int(d)) for i, d in zip(*filters.decode(v), strict=True)} for v in (x, y))
    assert len({i for i, _ in a & b}) >= 995
