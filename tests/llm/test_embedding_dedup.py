from math import inf, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest

from arrears.llm.cap_filters import CapFilters, l2_normalise
from arrears.llm.embedding_dedup import CapSearch, cosine_components
from arrears.llm.jobs import embedding_duplicates
from arrears.llm.linking import Tiling
from arrears.sources.tables import create_local_df
from tests.llm.support import (
    brute_force_components,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.support import load_arrow_table, write_parts

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_components(rows):
    def normalise_if_valid(vector, label):
        values = np.array(vector or [0], float)
        is_valid = label is not None and np.isfinite(values).all() and values.any()
        return is_valid and ((label, len(values)), values / np.linalg.norm(values))

    items = [(key, normalise_if_valid(vector, label)) for key, vector, label in rows]
    return brute_force_components(
        items, lambda a, b: a and b and a[0] == b[0] and a[1] @ b[1] >= 0.98
    )


def test_list_decode_returns_exactly_the_directions_in_the_cap():
    filters = CapFilters(64, 0.98, 0.99, seed=0)
    scores = np.random.default_rng(0).normal(0, 0.12, (3, 200, 12))
    first, second, third = scores
    sums = first[:, :, None, None] + second[:, None, :, None] + third[:, None, None]
    sums = sums.reshape(200, -1)
    cap_height = np.minimum(filters.height, sums.max(axis=1) - filters.reach)
    assert 0 < (cap_height == filters.height).sum() < 200
    in_cap = np.nonzero(sums >= cap_height[:, None])
    assert sorted(zip(*filters.list_decode(scores))) == list(zip(*in_cap))


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_pairs_at_threshold_share_a_bucket_and_orthogonal_pairs_do_not(dimensions):
    base, orthogonal = l2_normalise(
        np.random.default_rng(1).standard_normal((2, 500, dimensions))
    )
    orthogonal = l2_normalise(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    filters = CapFilters(dimensions, 0.98, 0.99999, seed=0)

    def count_colliding_pairs(vectors):
        collisions = set(zip(*filters.decode(base))) & set(
            zip(*filters.decode(vectors))
        )
        return len({row for row, _ in collisions})

    assert count_colliding_pairs(0.98 * base + sqrt(1 - 0.98**2) * orthogonal) == 500
    assert count_colliding_pairs(orthogonal) == 0


def test_components_match_brute_force_on_skewed_data(spark, small_pieces):
    rng = np.random.default_rng(2)
    centre = l2_normalise(rng.standard_normal(32))
    vectors = [
        centre + rng.normal(0, noise, 32) for noise in np.linspace(0.005, 0.04, 130)
    ]
    vectors += [centre] * 10 + [centre * 1e-30, -centre, *rng.standard_normal((50, 32))]
    vectors += [[np.cos(angle), np.sin(angle)] for angle in np.arange(12) * 0.15]
    labelled = [(np.array(vector).tolist(), 1) for vector in vectors]
    labelled += [(centre.tolist(), label) for label in (2, 2, 3, None, None)]
    labelled += [
        (invalid, 1) for invalid in (None, [], [0, 0], [1, None], [1, nan], [1, inf])
    ] * 2
    rows = [
        (key, *row)
        for key, row in zip(rng.permutation(len(labelled)).tolist(), labelled)
    ]
    rows += [
        rows[0],
        (None, *labelled[0]),
        (None, [1.0], 1),
        (0, [1.0], 7),
        (999, [2.0], 7),
    ]
    df = create_local_df(spark, rows, SCHEMA)
    actual = cosine_components(
        with_conflicting_columns(df), CapSearch(tiling=Tiling(nodes=16))
    )
    assert sorted_tuples(actual) == expected_components(rows)


def test_empty_table_has_no_components(spark):
    assert cosine_components(create_local_df(spark, [], SCHEMA), label=None).isEmpty()


def test_cosine_threshold_is_inclusive(spark):
    # The last two vectors have norm 50, so their cosines with the first are 49/50 and 48/50.
    vectors = [[1, 0, 0, 0], [49, 9, 3, 3], [48, -14, 0, 0]]
    df = create_local_df(
        spark, [(key, vector, 1) for key, vector in enumerate(vectors)], SCHEMA
    )
    assert [n_links for _, n_links, *_ in sorted_tuples(cosine_components(df))] == [
        1,
        1,
        0,
    ]


def test_job_finds_injected_near_duplicates(spark, tiny_tables, tmp_path):
    table = load_arrow_table(tiny_tables, "embeddings")
    rng = np.random.default_rng(0)
    rows = table.to_pylist()
    for i, row in enumerate(rows[:40]):
        vector = np.array(row["embedding"])
        perturbed = (
            vector
            + l2_normalise(rng.standard_normal(len(vector)))
            * np.linalg.norm(vector)
            / 8
        )
        rows.append(row | {"vec_id": 10**6 + i, "embedding": perturbed.tolist()})
    write_parts(pa.Table.from_pylist(rows, table.schema), tmp_path, "embeddings")
    expected = expected_components(
        row.values() for row in load_arrow_table(tmp_path, "embeddings").to_pylist()
    )
    assert sorted_tuples(embedding_duplicates(spark, str(tmp_path))) == expected
    assert sum(not kept for *_, kept in expected) == 40
