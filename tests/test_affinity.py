"""Taste groups: hand-sized cases with known answers and brute-force Python versions."""

from __future__ import annotations

import random

import duckdb
import pytest

from reviewscope.operators import affinity
from support import assert_same_bag

REVIEW_DDL = ("id BIGINT, product_id STRING, user_id STRING, profile_name STRING, helpful_num INT, "
              "helpful_den INT, score INT, time BIGINT, summary STRING, text STRING")


def reviews_from(spark, likes_by_user, extra=()):
    """Review rows scoring 4 for every (user, product) given, plus ``extra`` (user, product, score)."""
    rows = []
    for user, items in likes_by_user.items():
        for product in items:
            rows.append((len(rows), product, user, None, 0, 0, 4, 0, None, None))
    for user, product, score in extra:
        rows.append((len(rows), product, user, None, 0, 0, score, 0, None, None))
    return spark.createDataFrame(rows, REVIEW_DDL)


# Made-up likes of users A..H for the test: a small case on which the three groupings differ.
CASE = {
    "A": ["p1", "p2", "p3", "p4"],
    "B": ["p1", "p2", "p3"],
    "C": ["p1", "p2", "p3"],
    "D": ["p2", "p3", "p4"],
    "E": ["p5", "p5", "p6", "p6", "p7", "p7"],
    "F": ["p1", "p2"],
    "G": ["p8", "p9", "px"],
    "H": ["p8", "p9", "px"],
}


def rows_of(df, *cols):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def case_likes(spark):
    return affinity.distinct_likes(reviews_from(spark, CASE, extra=[("F", "p3", 3)])).cache()


def test_affine_pairs_on_case(case_likes):
    got = rows_of(affinity.affine_user_pairs(case_likes), "user_a", "user_b", "products")
    p123, p234, p89x = ("p1", "p2", "p3"), ("p2", "p3", "p4"), ("p8", "p9", "px")
    assert got == [("A", "B", p123), ("A", "C", p123), ("A", "D", p234), ("B", "C", p123), ("G", "H", p89x)]


def test_neighbourhoods_and_signatures_on_case(case_likes):
    got = rows_of(affinity.user_neighbourhoods(case_likes), "user_id", "neighbours", "products")
    assert got == [
        ("A", ("B", "C", "D", "F"), ("p1", "p2", "p3", "p4")),
        ("B", ("C", "D", "F"), ("p1", "p2", "p3")),
        ("C", ("D", "F"), ("p1", "p2", "p3")),
        ("G", ("H",), ("p8", "p9", "px")),
    ]
    assert rows_of(affinity.signature_groups(case_likes), "position", "users", "products") == [
        (1, ("B", "C"), ("p1", "p2", "p3"))]


def test_greedy_groups_on_case(case_likes):
    candidates = affinity.greedy_candidate_groups(affinity.affine_user_pairs(case_likes))
    assert rows_of(candidates, "seed", "users", "products") == [
        ("A", ("A", "B", "C"), ("p1", "p2", "p3")),
        ("B", ("B", "C"), ("p1", "p2", "p3")),
        ("G", ("G", "H"), ("p8", "p9", "px")),
    ]
    kept = affinity.disjoint_groups(candidates)
    assert rows_of(kept, "position", "seed", "users", "products") == [
        (1, "A", ("A", "B", "C"), ("p1", "p2", "p3")),
        (2, "G", ("G", "H"), ("p8", "p9", "px")),
    ]


def test_rejected_candidates_block_nothing(spark):
    chain = [("A", ["A", "B"]), ("B", ["B", "C"]), ("C", ["C", "D"]), ("D", ["D", "E"])]
    candidates = spark.createDataFrame([(s, u, ["p1", "p2", "p3"]) for s, u in chain],
                                       "seed string, users array<string>, products array<string>")
    assert [r.seed for r in affinity.disjoint_groups(candidates).orderBy("position").collect()] == ["A", "C"]


def test_popular_product_pairs_are_all_emitted_with_small_blocks(spark):
    fans = {f"u{i:03d}": ["hot"] for i in range(60)}
    fans.update({f"v{i}": ["cold"] for i in range(3)})
    likes = affinity.distinct_likes(reviews_from(spark, fans))
    pairs = affinity.co_liking_pairs(likes, block=7)
    got = rows_of(pairs, "user_a", "user_b", "product_id")
    hot = sorted(u for u, p in fans.items() if p == ["hot"])
    cold = sorted(u for u, p in fans.items() if p == ["cold"])
    expected = sorted([(a, b, "hot") for i, a in enumerate(hot) for b in hot[i + 1:]]
                      + [(a, b, "cold") for i, a in enumerate(cold) for b in cold[i + 1:]])
    assert got == expected


def brute_force_likes(data_dir):
    rows = duckdb.sql(f"SELECT DISTINCT user_id, product_id FROM read_parquet('{data_dir}/reviews.parquet') "
                      "WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL").fetchall()
    baskets = {}
    for user, product in rows:
        baskets.setdefault(user, set()).add(product)
    return baskets


def brute_force_greedy(baskets, min_common=3):
    users = sorted(baskets)
    candidates = []
    for i, u in enumerate(users):
        partners = [v for v in users[i + 1:] if len(baskets[u] & baskets[v]) >= min_common]
        if not partners:
            continue
        members, common = [u, partners[0]], baskets[u] & baskets[partners[0]]
        for w in partners[1:]:
            narrowed = common & baskets[w]
            if len(narrowed) >= min_common:
                members.append(w)
                common = narrowed
        candidates.append((u, tuple(sorted(members)), tuple(sorted(common))))
    kept, taken = [], set()
    for seed, members, common in candidates:
        if not taken & set(members):
            kept.append((len(kept) + 1, seed, members, common))
            taken |= set(members)
    return candidates, kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_greedy_groups_match_brute_force_on_tables(spark, root, folder):
    data_dir = f"{root}/{folder}"
    candidates, kept = brute_force_greedy(brute_force_likes(data_dir))
    likes = affinity.distinct_likes(spark.read.parquet(f"{data_dir}/reviews.parquet"))
    got = affinity.greedy_candidate_groups(affinity.affine_user_pairs(likes)).cache()
    assert_same_bag(got.collect(), candidates, f"candidates {folder}")
    assert_same_bag(affinity.disjoint_groups(got).collect(), kept, f"kept {folder}")


def test_group_blocks_render(spark):
    groups = spark.createDataFrame([(1, "A", ["A", "B"], ["p1", "p2", "p3"])],
                                   "position long, seed string, users array<string>, products array<string>")
    block = affinity.group_report_blocks(groups).collect()[0]
    assert block.first_user == "A"
    assert block.block == "Group: A, B\nCommon Products:\np1\np2\np3\n\n"


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_baskets_match_brute_force(spark, seed):
    import random

    rng = random.Random(seed)
    baskets = {f"u{i:02d}": {f"p{rng.randint(0, 9)}" for _ in range(rng.randint(1, 8))} for i in range(30)}
    likes = affinity.distinct_likes(reviews_from(spark, {u: sorted(ps) for u, ps in baskets.items()}))
    pairs = affinity.affine_user_pairs(likes, block=3)
    expected_pairs = [(a, b, tuple(sorted(baskets[a] & baskets[b])))
                      for a in sorted(baskets) for b in sorted(baskets) if a < b and len(baskets[a] & baskets[b]) >= 3]
    assert_same_bag(pairs.collect(), expected_pairs, "pairs")
    candidates, kept = brute_force_greedy(baskets)
    got = affinity.greedy_candidate_groups(pairs)
    assert_same_bag(got.collect(), candidates, "candidates")
    assert_same_bag(affinity.disjoint_groups(got).collect(), kept, "kept")


@pytest.mark.parametrize("combined,min_common", [(0, 3), (5, 3), (1000, 3), (5, 1), (5, 2), (5, 4)])
def test_affine_pairs_wherever_users_meet(spark, monkeypatch, combined, min_common):
    monkeypatch.setattr(affinity, "MAX_COMBINED", combined)
    rng = random.Random(combined + min_common)
    baskets = {f"u{u:02}": {f"p{min(int(rng.expovariate(0.2)), 40):02}" for _ in range(rng.randint(1, 14))} for u in range(40)}
    likes = spark.createDataFrame([(u, p) for u, basket in baskets.items() for p in basket], "user_id string, product_id string")
    expected = {(a, b): sorted(baskets[a] & baskets[b]) for a in baskets for b in baskets if a < b and len(baskets[a] & baskets[b]) >= min_common}
    assert {(r.user_a, r.user_b): r.products for r in affinity.affine_user_pairs(likes, min_common).collect()} == expected


def test_greedy_groups_need_one_pass_over_the_pairs(spark):
    rows = [("a", f"b{i:03}", [f"p{j:03}" for j in range(i, 60)]) for i in range(57)]
    pairs = spark.createDataFrame(rows, "user_a string, user_b string, products array<string>")
    groups = affinity.greedy_candidate_groups(pairs)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert rows_of(groups, "seed", "users", "products") == [("a", ("a", *(r[1] for r in rows)), ("p056", "p057", "p058", "p059"))]


@pytest.mark.parametrize("block", [7, 40, 200_000])
def test_greedy_groups_grow_where_pairs_are_found(spark, block):
    rng = random.Random(block)
    baskets = {f"u{u:02}": {f"p{min(int(rng.expovariate(0.2)), 40):02}" for _ in range(rng.randint(1, 14))} for u in range(50)}
    likes = spark.createDataFrame([(u, p) for u, basket in baskets.items() for p in basket], "user_id string, product_id string")
    pairs = affinity.affine_user_pairs(likes, block=block, ordered=True)
    groups = affinity.greedy_candidate_groups(pairs, ordered=True)
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1  # of baskets; pairs are not shuffled
    assert_same_bag(groups.collect(), brute_force_greedy(baskets)[0])
