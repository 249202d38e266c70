"""Matrix helpers that tasks use."""

import numpy as np

from hingeline.functions.matrices import deterministic_matmul


def test_equal_rows_get_equal_products_however_many_there_are():
    random = np.random.default_rng(0)
    row = random.normal(size=(1, 18))
    other = random.normal(size=(18, 101))
    alone = deterministic_matmul(row, other)
    np.testing.assert_allclose(alone, row @ other)
    for rows in range(20):
        assert np.array_equal(
            deterministic_matmul(row.repeat(rows, axis=0), other),
            alone.repeat(rows, axis=0),
        )
