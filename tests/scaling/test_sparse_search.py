import numpy as np
import pyarrow as pa

from reeltally.operators.sparse_search import top_k_in_tile, best_products
from tests.support import assert_same_rows, table


def test_term_in_every_document_returns_only_k_rows_per_query():
    queries = pa.table(
        {
            "query": range(50),
            "asked": ["the"] * 50,
            "need": [1.0] * 50,
            "bar": [0.0] * 50,
        }
    )
    items = pa.table(
        {
            "item": range(5000),
            "feature": ["the"] * 5000,
            "weight": 1.0 + np.arange(5000) % 100,
        }
    )
    assert top_k_in_tile(queries, items, 3)["item"].to_pylist() == [99, 199, 299] * 50


def test_top_k_dot_products_match_brute_force(any_spark):
    rng = np.random.default_rng(1)
    queries, items = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 1 / np.arange(1, 31))
        for n in (40, 90)
    )
    products = queries @ items.T
    thresholds = rng.integers(1, 12, 40)
    expected = [
        (query, int(item), float(products[query, item]), pos)
        for query in range(40)
        for pos, item in enumerate(np.argsort(-products[query], kind="stable")[:4], 1)
        if products[query, item] >= thresholds[query]
    ]
    query_rows = [
        (i, j, float(queries[i, j]), float(thresholds[i]))
        for i, j in np.argwhere(queries).tolist()
    ]
    item_rows = [(i, j, float(items[i, j])) for i, j in np.argwhere(items).tolist()]
    schema = "id long, feature int, weight double"
    actual = best_products(
        table(any_spark, f"{schema}, bar double", query_rows),
        table(any_spark, schema, item_rows),
        4,
    )
    assert_same_rows(actual, expected)
