import numpy as np
import pytest

from setlake.llm import embedding_dedup, queries
from setlake.llm.embedding_dedup import find_near_duplicate_vectors
from setlake.llm.lattice import ROOTS, LatticeTables, nearest_lattice_points
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import reference_components

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_at_cosine(rng, centers, cosine):
    noise = rng.normal(size=centers.shape)
    return cosine * centers + np.sqrt(1 - cosine**2) * normalize_vectors(
        noise - (noise * centers).sum(1, keepdims=True) * centers
    )


def expected_rows(adjacency):
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(adjacency)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(len(adjacency))
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert len(ROOTS) == 240 and ((ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ ROOTS.T).max() <= 1 + 1e-9


@pytest.mark.parametrize(
    "n_vectors, dimension", [(1_000, 16), (50_000, 64), (5_000_000, 256)]
)
def test_recall_at_threshold_holds_across_corpus_sizes(n_vectors, dimension):
    rng = np.random.default_rng(1)
    tables = LatticeTables.for_corpus(n_vectors, 0.9, 0.99)
    vectors = normalize_vectors(rng.normal(size=(1500, dimension)))
    cells = tables.cells(vectors)
    neighbor_cells = tables.cells(sample_at_cosine(rng, vectors, 0.9))
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(cells, neighbor_cells)]) >= 0.97
    )
    cell_sizes = np.unique(cells, return_counts=True)[1]
    assert (cell_sizes * (cell_sizes - 1)).sum() / len(
        vectors
    ) ** 2 * n_vectors / tables.n_tables < 5_000


@pytest.mark.parametrize("block_size", [100, 1024])
def test_candidate_pairs_are_verified_and_counted_once(spark, block_size):
    rng = np.random.default_rng(2)
    centers = normalize_vectors(rng.normal(size=(200, 32)))
    tight_cluster = sample_at_cosine(rng, centers[[0] * 300], 0.995)
    loose_cluster = sample_at_cosine(rng, centers[[1] * 200], 0.945)
    vectors = np.concatenate(
        [
            centers,
            sample_at_cosine(rng, centers, 0.901),
            sample_at_cosine(rng, centers, 0.899),
            tight_cluster,
            loose_cluster,
        ]
    )
    vectors = np.concatenate([vectors, vectors[[0, 0, 700]], 3 * vectors[5:8]])
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    cells = list(
        map(
            set,
            LatticeTables.for_corpus(len(vectors) - 3, 0.9, 0.99).cells(
                normalize_vectors(vectors)
            ),
        )
    )
    is_match = is_similar & np.array([[bool(a & b) for b in cells] for a in cells])
    assert is_match.sum() >= 0.99 * is_similar.sum()
    df = make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert_rows_equal(
        find_near_duplicate_vectors(df, block_size=block_size), expected_rows(is_match)
    )


def test_large_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(3)
    shuffle_counts = []
    original_tiles = embedding_dedup._tiles
    random_vectors = normalize_vectors(rng.normal(size=(20_000, 48)))
    vectors = np.concatenate(
        [sample_at_cosine(rng, random_vectors[[0] * 10_000], 0.995), random_vectors[1:]]
    )
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda *args: shuffle_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    actual = find_near_duplicate_vectors(
        make_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_rows_equal(
        actual,
        [
            (n, 9_999, 0, n == 0) if n < 10_000 else (n, 0, n, True)
            for n in range(len(vectors))
        ],
    )
    tables = LatticeTables.for_corpus(len(vectors), 0.9, 0.99)
    assert sum(shuffle_counts) <= 1.5 * len(vectors) * tables.n_tables * tables.n_cells


def test_multiple_passes_bound_shuffle_size_without_changing_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    shuffle_counts = []
    original_links_in = embedding_dedup._links_in
    centers = normalize_vectors(rng.normal(size=(1500, 24)))
    df = make_df(
        spark,
        VECTOR_SCHEMA,
        enumerate(
            np.concatenate([centers, sample_at_cosine(rng, centers, 0.93)]).tolist()
        ),
    )
    single_pass_df = find_near_duplicate_vectors(df, cells_per_pass=1000)
    assert single_pass_df.filter("NOT kept").count() >= 1480

    def links_in_spy(tiles, *args):
        shuffle_counts.append(tiles.count())
        return original_links_in(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_links_in", links_in_spy)
    monkeypatch.setattr(embedding_dedup, "_ROWS_PER_TASK", 2000)
    assert_rows_equal(find_near_duplicate_vectors(df, cells_per_pass=2), single_pass_df)
    assert (
        sum(shuffle_counts) >= 8 * df.count() and max(shuffle_counts) <= 3 * df.count()
    )


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
    ]
    similar = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e200, 1e199]),
        (22, [1e-200, -0.0]),
        (None, [2.0, 0.0]),
    ]
    unmatched = [(30, [1.0, 0.0, 0.0]), (31, [-1.0, 0.0]), (None, [0.0, 1.0])]
    df = make_df(spark, VECTOR_SCHEMA, [*enumerate(invalid), *similar, *unmatched])
    df = df.selectExpr("*", "1 AS node", "'x' AS n_links", "2 AS digest")
    assert_rows_equal(
        find_near_duplicate_vectors(df),
        [(n, 0, n, True) for n in (*range(len(invalid)), 30, 31, None)]
        + [(n, 4, 20, n == 20) for n, _ in similar],
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_df(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    vectors = normalize_vectors(np.array([row.embedding for row in rows]))
    ids = [row.vec_id for row in rows]
    expected = [
        (ids[n], degree, ids[root], kept)
        for n, degree, root, kept in expected_rows(vectors @ vectors.T >= 0.9)
    ]
    assert_rows_equal(queries.embedding_near_copies(spark, sample_dir), expected)
