"""Job 3: groups of users with similar taste.

A *like* is a distinct (user_id, product_id) pair from a review scored ``min_score`` or more, both
ids present; P(u) is the set of products user u likes. Ids compare exactly, by code points.

Three groupings are offered, because three readings of "users who like at least 3 of the same
products" are in use:

* every product triple liked by two or more users gives the group of all its fans, reported with
  every product the members all like (:mod:`reviewscope.operators.product_sets`);
* :func:`signature_groups` - users grouped by their signature, the part of P(u) that some later
  user also likes;
* :func:`disjoint_groups` over :func:`greedy_candidate_groups` - groups grown greedily from each
  seed user and then kept in seed order unless they overlap a group kept earlier.

Popular products are the scale hazard: a product with d fans has d(d-1)/2 fan pairs, and one
product may hold a large share of all likes. Pair enumeration therefore splits each product's
fans into blocks and spreads the block pairs over tasks (:func:`co_liking_pairs`), and the
affine-pair search counts common products for two blocks of users at a time (:func:`affine_user_pairs`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.operators.common_likes import ordered_pairs_with_common_likes, pairs_with_common_likes
from reviewscope.operators.later_fans import later_fans
from reviewscope.operators.ordering import materialize, with_position
from reviewscope.session import new_work_path

# Fans per block when a product's fans are paired: a block pair yields at most this squared.
DEFAULT_FAN_BLOCK = 2048
# Likes per block when users are compared: a task holds two blocks at a time.
DEFAULT_LIKE_BLOCK = 200_000
# Users whose common products with a whole block are counted at once.
MAX_COMBINED = 40


def liked_reviews(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """Reviews scored ``min_score`` or more (NULL scores dropped), all columns unchanged."""
    return reviews.where(F.col("score") >= min_score)


def distinct_likes(reviews: DataFrame, min_score: int = 4) -> DataFrame:
    """One (user_id, product_id) edge per like; repeated reviews give one edge."""
    return (liked_reviews(reviews, min_score)
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
            .select("user_id", "product_id").distinct())


def user_baskets(likes: DataFrame, min_size: int = 3) -> DataFrame:
    """Each user's liked products, sorted, for users with at least ``min_size`` of them."""
    baskets = likes.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    return baskets.where(F.size("products") >= min_size)


def product_fans(likes: DataFrame) -> DataFrame:
    """Each liked product's fans, sorted. A popular product's list is complete, however long."""
    return likes.groupBy("product_id").agg(F.array_sort(F.collect_list("user_id")).alias("users"))


def _block_count(fans: Column, block: int) -> Column:
    return F.greatest(F.lit(1), F.ceil(fans / F.lit(block))).cast("int")


def _pairs_within_products(tagged: DataFrame) -> DataFrame:
    """Pair the fans of each product. ``tagged`` holds (user_id, product_id, __blocks): the
    number of blocks the product's fans are hashed into. Block pair (i, j), i <= j, is one join
    key, so a popular product's pairs spread over many tasks of at most block^2 pairs each."""
    tagged = tagged.withColumn("__block", F.pmod(F.xxhash64("user_id"), F.col("__blocks")).cast("int"))
    left = tagged.select(
        "product_id", F.col("user_id").alias("__u"), F.col("__block").alias("__i"),
        F.explode(F.sequence(F.col("__block"), F.col("__blocks") - 1)).alias("__j"))
    right = tagged.select(
        "product_id", F.col("user_id").alias("__v"), F.col("__block").alias("__j"),
        F.explode(F.sequence(F.lit(0), F.col("__block"))).alias("__i"))
    joined = left.join(right, ["product_id", "__i", "__j"])
    same_block = F.col("__i") == F.col("__j")
    kept = joined.where((same_block & (F.col("__u") < F.col("__v"))) | ~same_block)
    return kept.select(F.least("__u", "__v").alias("user_a"), F.greatest("__u", "__v").alias("user_b"),
                       "product_id")


def product_popularity(likes: DataFrame) -> DataFrame:
    """Fans per liked product: (product_id, fans)."""
    return likes.groupBy("product_id").agg(F.count(F.lit(1)).alias("fans"))


def co_liking_pairs(likes: DataFrame, block: int = DEFAULT_FAN_BLOCK) -> DataFrame:
    """Every (user_a, user_b, product_id) with user_a < user_b both liking the product.

    A product with d fans yields all d(d-1)/2 pairs. Its fans are hashed into ceil(d / block)
    blocks and each block pair is paired in its own task, so a popular product's pairs are
    spread over many tasks instead of landing in one. A product with few fans has one block and
    is joined as usual.
    """
    popularity = product_popularity(likes)
    tagged = likes.join(popularity.select("product_id", _block_count(F.col("fans"), block).alias("__blocks")),
                        "product_id")
    return _pairs_within_products(tagged)


def affine_user_pairs(likes: DataFrame, min_common: int = 3, block: int = DEFAULT_LIKE_BLOCK, ordered: bool = False) -> DataFrame:
    """Pairs user_a < user_b whose baskets share at least ``min_common`` products, with the
    shared products sorted.

    Users with fewer likes are left out first. The others meet in blocks of about ``block`` likes,
    where common products are counted without writing down who likes the same product. With
    ``ordered``, all pairs of a ``user_a`` are in one partition and come there by ascending ``user_b``.
    """
    baskets = materialize(user_baskets(likes, min_common))
    search = ordered_pairs_with_common_likes if ordered else pairs_with_common_likes
    return search(baskets, min_common, block, MAX_COMBINED)


def group_order() -> list[Column]:
    return [F.col("users").asc(), F.col("products").asc()]


def signatures(likes: DataFrame) -> DataFrame:
    """S(u): the products of P(u) that some user v > u also likes, i.e. whose highest fan id is
    above u. Found from one maximum per product, without pairing users."""
    top_fan = likes.groupBy("product_id").agg(F.max("user_id").alias("__top_fan"))
    shared = likes.join(top_fan, "product_id").where(F.col("__top_fan") > F.col("user_id"))
    return shared.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))


def user_neighbourhoods(likes: DataFrame, min_common: int = 3, block: int = DEFAULT_LIKE_BLOCK) -> DataFrame:
    """For each user u with |S(u)| >= ``min_common``: the later users sharing any liked product
    (neighbours) and S(u) (products), both sorted. Users with few likes still act as neighbours.

    Users are dealt to blocks of about ``block`` likes. Each block gets the fans of its products once
    and lists a user's neighbours from these, so no pair of users is ever shuffled.
    """
    sig = materialize(signatures(likes).where(F.size("products") >= min_common))
    return later_fans(sig, product_fans(likes), block)


def signature_groups(likes: DataFrame, min_common: int = 3) -> DataFrame:
    """Users with |S(u)| >= ``min_common`` grouped by equal S(u); signatures held by two or more
    users, numbered by members then products."""
    sig = signatures(likes).where(F.size("products") >= min_common)
    groups = (sig.groupBy("products").agg(F.array_sort(F.collect_list("user_id")).alias("users"))
              .where(F.size("users") >= 2))
    return with_position(groups, group_order()).select("position", "users", "products")


def _written_round(df: DataFrame, path: str, number: int) -> DataFrame:
    """Keep one round of a search below ``path`` and continue from the written copy."""
    part = f"{path}/round={number}"
    df.write.parquet(part)
    return df.sparkSession.read.schema(df.schema).parquet(part)


def _grow_groups(min_common: int, in_turn: bool) -> Callable:
    """Grow each seed's group while its partners pass by in ascending order. Unless seeds come
    ``in_turn``, a group is open until the last pair."""
    def rows(done: dict[str, tuple[list[str], set[str]]]) -> pa.RecordBatch:
        lists = [pa.array(list(done), pa.string()), pa.array([[seed, *users] for seed, (users, _) in done.items()], pa.list_(pa.string())),
                 pa.array([sorted(common) for _, common in done.values()], pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(lists, names=["seed", "users", "products"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[str, tuple[list[str], set[str]]] = {}
        for batch in batches:
            for seed, partner, products in zip(*(batch.column(c).to_pylist() for c in ("user_a", "user_b", "products"))):
                if seed not in groups:
                    groups[seed] = [partner], set(products)
                    continue
                users, common = groups[seed]
                if len(both := common.intersection(products)) >= min_common:
                    users.append(partner)
                    groups[seed] = users, both
            if in_turn and len(groups) > 1:
                last = groups.popitem()
                yield rows(groups)
                groups = dict([last])
        if groups:
            yield rows(groups)
    return grow


def greedy_candidate_groups(pairs: DataFrame, min_common: int = 3, ordered: bool = False) -> DataFrame:
    """For each seed u with a partner: the group grown by visiting partners v > u (sharing at
    least ``min_common`` products with u) in ascending order.

    The first partner starts the group with C = P(u) & P(v); a later partner w joins when
    C & P(w) keeps at least ``min_common`` products, and C becomes that intersection. C is always
    a subset of P(u), so only the seed's affine pairs can join.

    A task holds groups' members and C, never a seed's partners with all they share. If the pairs come
    ``ordered`` from :func:`affine_user_pairs`, groups grow where the pairs are found. Others are
    shuffled and sorted once.
    """
    pairs = pairs.select("user_a", "user_b", "products")
    if not ordered:
        pairs = pairs.repartition("user_a").sortWithinPartitions("user_a", "user_b")
    return pairs.mapInArrow(_grow_groups(min_common, not ordered), "seed string, users array<string>, products array<string>")


def disjoint_groups(candidates: DataFrame) -> DataFrame:
    """Keep candidate groups in seed order unless they overlap a group already kept.

    The sequential rule is evaluated in rounds (the lexicographically first maximal independent
    set): a candidate whose seed is the smallest one at each of its members is kept for sure; it
    then leaves together with every candidate that shares a member with it. A rejected candidate
    blocks nothing, and each round keeps at least the smallest seed, so the search ends. Rounds
    carry the members of undecided candidates only.
    """
    candidates = materialize(candidates.select("seed", "users", "products"))
    path = new_work_path(candidates.sparkSession, "disjoint-groups")
    members, number = candidates.select("seed", F.explode("users").alias("user_id")), 0
    while True:
        smallest = members.groupBy("user_id").agg(F.min("seed").alias("first_seed"))
        claims = _written_round(members.join(smallest, "user_id").select("seed", "user_id", "first_seed"), path, number)
        if claims.isEmpty():
            break
        kept = claims.groupBy("seed").agg(F.bool_and(F.col("seed") == F.col("first_seed")).alias("kept")).where("kept")
        # All members of a kept group name it as their first, so whoever meets it has it among theirs.
        decided = claims.join(kept.select(F.col("seed").alias("first_seed")), "first_seed", "left_semi").select("seed").distinct()
        members, number = claims.join(decided, "seed", "left_anti").select("seed", "user_id"), number + 1
    rounds = candidates.sparkSession.read.schema(claims.schema).parquet(path)
    kept = (rounds.groupBy("round", "seed").agg(F.bool_and(F.col("seed") == F.col("first_seed")).alias("kept")).where("kept").select("seed"))
    return with_position(candidates.join(kept, "seed", "left_semi"), [F.col("seed").asc()]).select("position", "seed", "users", "products")


def group_report_blocks(groups: DataFrame) -> DataFrame:
    """Render groups as text blocks: 'Group: ' and the members joined by ', ', a line feed,
    'Common Products:' and a line feed, each product followed by a line feed, and one more line
    feed. ``first_user`` is the smallest member."""
    products = F.array_join(F.transform("products", lambda p: F.concat(p, F.lit("\n"))), "")
    block = F.concat(F.lit("Group: "), F.array_join("users", ", "), F.lit("\nCommon Products:\n"),
                     products, F.lit("\n"))
    return groups.select(F.col("users")[0].alias("first_user"), block.alias("block"))
