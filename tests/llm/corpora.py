"""Small corpora for testing the corpus operators. All text is synthetic."""

import random
import re

from tests.helpers import final_plan, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = "row key digest possible block bitmap probed rank position component size line kept count".split()


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = "ka lo mi ne ru sa te vi wo zu ba de fi go hu ja".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, or from strings with IDs assigned from zero."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(
        spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows]
    ).repartition(n_partitions)


def with_clashing_columns(docs):
    """Add columns with conflicting or edge-case names and types, with values derived from ``doc_id``."""
    extra_cols = [
        f"concat('{name} of ', doc_id) AS `{name}`" for name in (*CLASHING_NAMES, "a.b")
    ]
    return docs.selectExpr("*", *extra_cols, "map('id', doc_id) AS tags")


def assert_columns_preserved(result, docs):
    assert result.columns[: len(docs.columns)] == docs.columns
    for row in result.where("doc_id IS NOT NULL").collect():
        assert [row[name] for name in CLASHING_NAMES] == [
            f"{name} of {row.doc_id}" for name in CLASHING_NAMES
        ]
        assert row.tags == {"id": row.doc_id}


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", final_plan(df))


def reference_components(nodes, edges) -> dict:
    """Compute connected components by brute force, mapping each node to the smallest node in its component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            larger, smaller = sorted(
                (components[a], components[b]), key=len, reverse=True
            )
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(group): min(group)
        for group in {id(group): group for group in components.values()}.values()
    }
    return {node: min_nodes[id(group)] for node, group in components.items()}
