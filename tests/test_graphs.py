"""Tests for basket analysis, PageRank and identity resolution against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.made_up import create_df
from tillroll.operators import identity
from tillroll.workspace import get_shared_folder

# Small enough that many of the test's baskets count as large.
TILE_PRODUCTS = 4


@pytest.fixture(scope="module")
def contents() -> list[set[str]]:
    """Return baskets of varied sizes, with a best seller and one basket of nearly all products."""
    rng = random.Random(3)
    products = [f"p{number:02}" for number in range(24)]
    sizes = [1, 1, 2, 2, 3, 3, 4, 5, 7, 12]
    baskets = [set(rng.sample(products, rng.choice(sizes))) for _ in range(70)]
    for basket in baskets[::3]:
        basket.add("best seller")
    return [*baskets, {*products, "only here", "and this"}, {"alone"}, {"É", "z"}]


def count_itemsets(baskets: list[set[str]], size: int) -> Counter:
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


def test_identity_groups_resolve_transitive_links_and_shared_emails(spark):
    # The email addresses are synthetic.
    chained_accounts = [
        f"chain {number:03}" for number in random.Random(0).sample(range(200), 200)
    ]
    shared_email_accounts = [f"desk {number:02}" for number in range(60)]
    edges = [
        (account, f"{n + step}@a")
        for n, account in enumerate(chained_accounts)
        for step in (0, 1)
    ]
    edges += [
        (account, " DESK@b" if n % 2 else "desk@b ")
        for n, account in enumerate(shared_email_accounts)
    ]
    edges += [
        ("junk 1", "none"),
        ("junk 2", "none"),
        ("no address", None),
        ("own", "own@c"),
    ]
    edges += [(None, "0@a"), (None, "desk@b")]
    groups_df = identity.identity_groups(
        create_df(spark, "customer_id string, email string", edges * 2)
    )
    assert_rows_equal(
        groups_df,
        [(account, "chain 000", 200) for account in chained_accounts]
        + [(account, "desk 00", 60) for account in shared_email_accounts]
        + [
            (account, account, 1)
            for account in ("junk 1", "junk 2", "no address", "own")
        ],
    )
