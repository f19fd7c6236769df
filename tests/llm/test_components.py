import random

import pytest

from setlake.llm.components import EDGE_SCHEMA, connected_components
from tests.helpers import make_df
from tests.llm.corpora import reference_components


def make_mixed_graph():
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(1000)]
    star = [(5000, n) for n in range(4000, 5000)]
    random_edges = [
        (-rng.randrange(1, 1500), -rng.randrange(1, 1500)) for _ in range(900)
    ]
    return [*chain, *star, *random_edges, (7000, 7000), (8000, 8001), (8001, 8000)]


@pytest.mark.parametrize(
    "links, links_per_task",
    [([], 10), (make_mixed_graph(), 10_000), (make_mixed_graph(), 400)],
)
def test_connected_components_match_brute_force(spark, links, links_per_task):
    actual = connected_components(
        make_df(spark, EDGE_SCHEMA, links), links_per_task
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_components({n for link in links for n in link}, links).items()
    )
