"""Small test corpora with edge-case rows. All text is synthetic."""

import random
from collections import Counter, defaultdict

from tests.support import make_df

DOCUMENT = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ri to mu sen wa no shi".split(),
    "bb": "sch ung ber keit ü ge ach pf".split(),
    "cc": "eau oi é que ment ç ier aux".split(),
}


def prose(seed, num_words=60, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\r\n\x0b\x0c"),
    (-3, "\xa0"),
    (-2, "Ünï 🚢\x00 ÉÀ"),
    (-1, "same row"),
    (-1, "same row"),
    (None, "same row"),
    (None, "only without an id"),
    (2**63 - 1, prose("long", 70_000)),
]


def with_conflicting_columns(df, *names):
    """Add columns to ``df`` whose names collide with those an operator creates."""
    return df.selectExpr(
        "*", *(f"map('clash', 1) AS `{name}`" for name in (*names, "a.b"))
    )


def documents(spark, records, *conflicting_cols):
    return with_conflicting_columns(
        make_df(spark, DOCUMENT, records).repartition(3), *conflicting_cols
    )


def min_component_ids(ids, edges):
    """Return the minimum non-null id in each row's connected component, by breadth-first search."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    min_id_by_row = {}
    for start in range(len(ids)):
        visited, frontier = set(), {start} - min_id_by_row.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[row] for row in frontier)) - visited
        non_null_ids = [ids[row] for row in visited if ids[row] is not None]
        min_id_by_row |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [min_id_by_row[row] for row in range(len(ids))]


def assert_same_multiset(actual, expected):
    assert Counter(actual) == Counter(expected)
