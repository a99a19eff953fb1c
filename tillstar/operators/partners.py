"""Exact top-k co-occurring items, without enumerating all pairs in very wide baskets.

A pair's count is a sum over baskets, in which wide baskets are the hot keys. Narrow baskets are
counted directly, at a bounded cost per item. Each item's k-th highest count so far becomes its
pruning threshold (``bar``). For the remainder, identical wide baskets are deduplicated, and items
that occur in exactly the same wide baskets are grouped. A group's ID is its smallest item.

* If a group occurs in fewer wide baskets than its items' thresholds, those baskets cannot add a new
  top-k partner. The few existing candidates are looked up in them.
* Every other group is counted in chunks against the groups in its wide baskets, except the widest.
  That basket also needs only lookups: partners that occur nowhere else all tie, so only its
  smallest items can reach the top k that way.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.operators.ordered import top_per_group
from tillstar.session import (
    run_concurrently,
    materialize,
    small_scans,
    small_shuffle_tasks,
)

# Maximum number of items that a single task pairs with each other.
CHUNK_ITEMS = 128
# Target number of item pairs from narrow baskets that a single task aggregates in memory.
PAIRS_PER_TASK = 4_000_000

_PAIR_KEY = ["item", "other"]
_GROUP_PAIR_KEY = ["group", "other_group"]


def top_cooccurring_items(
    items: DataFrame, limit: int, chunk_size: int = CHUNK_ITEMS
) -> DataFrame:
    """Return the top ``limit`` co-occurring items for each item.

    Expects distinct (``basket``, ``item``) rows and returns ``item``, ``other``, ``shared`` and
    ``position``. Pairs are ranked by shared basket count descending, then by ``other`` ascending.
    ``chunk_size`` only controls the work per task; it never changes the result.
    """
    spark = items.sparkSession
    with small_scans(spark):
        basket_sizes = materialize(items.groupBy("basket").count(), "sizes")
        wide_baskets = materialize(
            basket_sizes.filter(col("count") > chunk_size), "wide"
        )
        narrow_baskets = basket_sizes.filter(col("count") <= chunk_size)
        estimated_pairs = narrow_baskets.selectExpr(
            "nvl(sum(count * (count + 1) DIV 2), 0)"
        ).first()[0]
        with small_shuffle_tasks(spark, estimated_pairs):
            return _rank_cooccurrences(
                items, wide_baskets, estimated_pairs, limit, chunk_size
            )


def _rank_cooccurrences(
    items: DataFrame,
    wide_baskets: DataFrame,
    estimated_pairs: int,
    limit: int,
    chunk_size: int,
) -> DataFrame:
    """Rank co-occurring items, given the wide baskets and a pair estimate for the narrow ones."""
    narrow_items = items.join(wide_baskets, "basket", "anti")
    narrow_counts, (groups, members) = run_concurrently(
        items.sparkSession,
        lambda: _symmetrize_pairs(
            materialize(_count_cooccurrences(narrow_items, estimated_pairs), "near")
        ),
        lambda: _deduplicate_wide_baskets(
            materialize(items.join(wide_baskets, "basket", "semi"), "wide-items")
        ),
    )
    item_bounds = materialize(
        _compute_pruning_bounds(narrow_counts, groups, members, limit), "standing"
    )
    group_bounds = item_bounds.groupBy("group", "reach", "widest").agg(
        F.min("bar").alias("bar")
    )
    needs_full_count = (col("reach") >= col("bar")) & (col("basket") != col("widest"))
    member_bounds = materialize(members.join(group_bounds, "group"), "roles")
    chunked_counts = materialize(
        _count_pairs_in_chunks(
            member_bounds.filter(needs_full_count), members, chunk_size
        ),
        "counted",
    )
    lookups = member_bounds.filter(~needs_full_count)

    candidates = _prune_candidates(narrow_counts, item_bounds).join(
        groups.toDF("other", "other_group"), "other", "left"
    )
    candidates = materialize(candidates, "contenders")
    tiebreak_pairs = _lowest_group_candidates(
        lookups.filter("bar <= copies"), members, limit
    )
    group_pairs = (
        candidates.select(*_GROUP_PAIR_KEY)
        .dropna()
        .union(tiebreak_pairs)
        .withColumn("wide", lit(0))
    )
    group_pairs = materialize(
        _sum_wide_counts(group_pairs.union(chunked_counts)), "group-pairs"
    )
    other_members = members.selectExpr("basket", "group AS other_group", "copies")
    matches = group_pairs.join(lookups.select("group", "basket"), "group").join(
        other_members, other_members.columns[:2]
    )
    wide_totals = materialize(
        _sum_wide_counts(group_pairs.union(matches.select(*_GROUP_PAIR_KEY, "copies"))),
        "group-totals",
    )

    candidate_totals = candidates.join(wide_totals, _GROUP_PAIR_KEY, "left").selectExpr(
        *_PAIR_KEY, "shared + nvl(wide, 0) AS shared"
    )
    all_candidates = candidate_totals.union(
        _top_wide_basket_pairs(wide_totals, groups, limit)
    ).filter("item != other")
    return _top_pairs_per_item(
        all_candidates.groupBy(*_PAIR_KEY).agg(F.max("shared").alias("shared")), limit
    )


def find_canonical_owners(rows: DataFrame, owner: str, member: str) -> DataFrame:
    """Map each ``owner`` to ``twin``, the smallest owner with an identical set of members.

    Matches are found by hash and then verified. On a hash collision, an owner maps to itself.
    """
    digests = rows.groupBy(owner).agg(
        count("*").alias("size"), bit_xor(xxhash64(member)).alias("digest")
    )
    digests = materialize(digests, "digests")
    min_owners = materialize(
        digests.groupBy("size", "digest").agg(F.min(owner).alias("twin")), "least"
    )
    candidates = digests.join(min_owners, ["size", "digest"]).select(owner, "twin")
    members_to_verify = rows.join(candidates.filter(col(owner) != col("twin")), owner)
    collisions = members_to_verify.join(
        rows.withColumnRenamed(owner, "twin"), ["twin", member], "anti"
    )
    collisions = collisions.select(owner, col(owner).alias("itself")).distinct()
    verified = candidates.join(collisions, owner, "left")
    return materialize(
        verified.select(owner, coalesce("itself", "twin").alias("twin")), "twins"
    )


def _deduplicate_wide_baskets(wide_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each item's ``group``, and each distinct basket's groups with ``copies`` and ``size``."""
    groups, baskets = run_concurrently(
        wide_items.sparkSession,
        lambda: find_canonical_owners(wide_items, "item", "basket").toDF(
            "item", "group"
        ),
        lambda: find_canonical_owners(wide_items, "basket", "item")
        .groupBy("twin")
        .count(),
    )
    basket_groups = wide_items.join(groups.filter("item = group"), "item").select(
        "basket", "group"
    )
    basket_sizes = basket_groups.groupBy("basket").agg(count("*").alias("size"))
    basket_stats = materialize(
        baskets.toDF("basket", "copies").join(basket_sizes, "basket"), "baskets"
    )
    return groups, materialize(basket_groups.join(basket_stats, "basket"), "members")


def _count_cooccurrences(items: DataFrame, estimated_pairs: int) -> DataFrame:
    """Count shared baskets per pair (``item < other``), partially aggregating before the shuffle."""
    num_partitions = max(
        items.sparkSession.sparkContext.defaultParallelism,
        ceil(estimated_pairs / PAIRS_PER_TASK),
    )
    repartitioned = items.repartition(num_partitions, "basket")
    baskets = repartitioned.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    later_items = F.slice("items", col("index") + 2, size("items"))
    return (
        baskets.select("items", posexplode("items").alias("index", "item"))
        .select("item", explode(later_items).alias("other"))
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    reversed_pair = struct(col("other").alias("item"), col("item").alias("other"))
    return counts.select(inline(array(struct(*_PAIR_KEY), reversed_pair)), "shared")


def _compute_pruning_bounds(
    narrow_counts: DataFrame, groups: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Return the pruning bounds for each item.

    Includes its threshold (``bar``), ``group``, wide basket count (``reach``) and ``widest`` basket.
    """
    kth_pairs = _top_pairs_per_item(narrow_counts, limit).filter(
        col("position") == limit
    )
    group_stats = members.groupBy("group").agg(
        F.sum("copies").alias("reach"),
        F.max(struct("size", "basket"))["basket"].alias("widest"),
    )
    thresholds = kth_pairs.select("item", col("shared").alias("bar"))
    return thresholds.join(groups.join(group_stats, "group"), "item", "full").fillna(
        0, ["bar", "reach"]
    )


def _prune_candidates(narrow_counts: DataFrame, item_bounds: DataFrame) -> DataFrame:
    """Drop pairs that would miss the threshold even if they shared all the item's wide baskets."""
    candidates = narrow_counts.join(item_bounds, "item", "left").filter(
        "bar IS NULL OR shared + reach >= bar"
    )
    return candidates.select(*_PAIR_KEY, "shared", "group")


def _count_pairs_in_chunks(
    members_to_count: DataFrame, members: DataFrame, chunk_size: int
) -> DataFrame:
    """Count shared baskets per group pair for the given members, splitting baskets across tasks."""
    num_chunks = F.ceil(col("size") / chunk_size)
    chunk_id = pmod(xxhash64("group"), num_chunks).alias("chunk")
    other_members = members.select(
        "basket", chunk_id, expr("group other_group"), expr("copies wide")
    )
    all_chunk_ids = explode(sequence(lit(0), num_chunks - 1)).alias("chunk")
    replicated = members_to_count.select("basket", "group", all_chunk_ids).repartition(
        "basket", "chunk"
    )
    return _sum_wide_counts(replicated.join(other_members, ["basket", "chunk"]))


def _lowest_group_candidates(
    lookups: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Pair each group with its basket's lowest group IDs, with one extra to allow for a self-pair."""
    lowest_groups = top_per_group(members, ["basket"], ["group"], limit + 1)
    return lookups.join(
        lowest_groups.selectExpr("basket", "group other_group"), "basket"
    ).select(*_GROUP_PAIR_KEY)


def _top_wide_basket_pairs(
    wide_totals: DataFrame, groups: DataFrame, limit: int
) -> DataFrame:
    """Return each item's top pairs in wide baskets only, with one extra to allow for a self-pair."""
    lowest_items = top_per_group(groups, ["group"], ["item"], limit + 1)
    top_groups = top_per_group(
        wide_totals, ["group"], [desc("wide"), "other_group"], limit + 1
    )
    candidate_items = top_groups.join(
        lowest_items.selectExpr("group AS other_group", "item AS other"), "other_group"
    )
    top_items = top_per_group(
        candidate_items.filter("wide > 0"),
        ["group"],
        [desc("wide"), "other"],
        limit + 1,
    )
    return groups.join(materialize(top_items, "best-in-wide"), "group").select(
        *_PAIR_KEY, "wide"
    )


def _sum_wide_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_PAIR_KEY).agg(F.sum("wide").alias("wide"))


def _top_pairs_per_item(counts: DataFrame, limit: int) -> DataFrame:
    return top_per_group(counts, ["item"], [desc("shared"), "other"], limit)
