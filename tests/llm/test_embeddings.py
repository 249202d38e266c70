"""Test binary quantization statistics, and embedding deduplication against an all-pairs reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hingeline.llm.binary_codes import LEFT, RIGHT, Quantizer
from hingeline.llm.embeddings import CosineSearchConfig, find_embedding_duplicates
from hingeline.llm.queries import near_duplicate_vectors
from hingeline.llm.queries_sql import COSINE_COMPONENTS_SQL
from hingeline.sources.tables import create_local_dataframe, read_table
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_by_id


def make_vector_with_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory):
    """Write synthetic pairs above and below the threshold, clusters, a chain and invalid vectors."""
    rng = np.random.default_rng(0)
    bases = rng.standard_normal((200, 24))
    vectors = [
        *bases,
        *(
            make_vector_with_cosine(base, rng.uniform(0.88, 0.92), rng)
            for base in bases
        ),
    ]
    vectors += [
        make_vector_with_cosine(bases[0], rng.uniform(0.9, 1), rng) for _ in range(150)
    ]
    vectors += [make_vector_with_cosine(bases[1], 0.999, rng) for _ in range(100)]
    for _ in range(20):
        vectors.append(3 * make_vector_with_cosine(vectors[-1], 0.91, rng))
    vectors += [bases[2]] * 30 + [bases[1]] * 3 + vectors[400:410]
    vectors += [None, [], [0.0] * 24, [1.0, None], [1.0, np.nan], [1.0, np.inf]] * 2
    vectors += [
        [1.0, 0.0],
        [1.0, -0.0],
        [1.0, 0.1],
        [-1.0, 0.0],
        [2.0],
        [3.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = pa.array(
        [v if v is None else list(v) for v in vectors], pa.list_(pa.float32())
    )
    columns = {"vec_id": rng.permutation(len(vectors)) - 50, "embedding": embeddings}
    columns |= dict.fromkeys([*CONFLICTING_COLUMNS, "vector"], ["extra"] * len(vectors))
    data_dir = tmp_path_factory.mktemp("vectors")
    pq.write_table(pa.table(columns), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("dimension", [3, 64])
def test_estimates_are_unbiased_with_predicted_variance(dimension):
    left = np.eye(1, dimension)
    right = make_vector_with_cosine(left[0], 0.9, np.random.default_rng(0))[None]
    errors = []
    for seed in range(400):
        quantizer = Quantizer(dimension, seed)
        codes = quantizer.encode(left, LEFT), quantizer.encode(right, RIGHT)
        errors.append(
            (quantizer.estimates(*codes) - 0.9) / quantizer.deviations(*codes, 0.9)
        )
    assert np.mean(errors) == pytest.approx(0, abs=0.15)
    assert np.std(errors) == pytest.approx(1, abs=0.12)


def test_confidence_bounds_prune_nearly_all_unrelated_pairs():
    vectors = np.random.default_rng(0).standard_normal((2, 300, 64))
    left, right = vectors / np.linalg.norm(vectors, axis=2, keepdims=True)
    quantizer = Quantizer(64)
    codes = quantizer.encode(left, LEFT), quantizer.encode(right, RIGHT)
    margins = CosineSearchConfig().confidence * quantizer.deviations(*codes, 0.9)
    assert (quantizer.estimates(*codes) + margins >= 0.9).mean() < 0.001


def test_report_matches_reference_sql(spark, planted_data):
    expected = run_sql(COSINE_COMPONENTS_SQL, planted_data)
    assert_same_rows(near_duplicate_vectors(spark, planted_data), expected)


def test_cores_and_split_cells_count_each_edge_once(spark, planted_data):
    vectors = read_table(spark, planted_data, "embeddings")
    actual = find_embedding_duplicates(vectors, CosineSearchConfig(cell_vectors=24))
    assert_same_rows(actual, run_sql(COSINE_COMPONENTS_SQL, planted_data))


def test_handles_extreme_doubles_and_null_or_duplicate_ids(spark):
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    actual = find_embedding_duplicates(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    assert collect_by_id(actual) == {1: (1, 1, True), 2: (1, 1, False)}


def test_empty_input_returns_no_rows(spark):
    empty_df = create_local_dataframe(spark, [], "vec_id long, embedding array<float>")
    assert find_embedding_duplicates(empty_df).isEmpty()
