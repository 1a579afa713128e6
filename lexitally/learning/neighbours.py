"""Approximate nearest neighbour search over sparse vectors by cosine similarity.

To avoid an all-pairs comparison, candidates come from an inverted index: each item's top-weighted
features are joined to those features' champion lists (their top-weighted items). The items closest
to the centroid are candidates for every item, since they are similar to many items without sharing
a top feature with any. Candidates are then scored exactly. Quality is measured against an exact
search on a few probe items, and the search is widened a bounded number of times for the items
whose results are still improving.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lexitally.learning.features import compute_idf
from lexitally.learning.sparse_products import (
    compute_pair_dot_products,
    num_vector_parts,
)
from lexitally.operators.lookups import join_with_key_counts, join_lookup
from lexitally.operators.ordering import top_k_rows
from lexitally.storage.scratch import (
    materialize,
    estimate_source_bytes,
    estimate_task_count,
)

logger = logging.getLogger(__name__)

_NUM_CENTRAL_ITEMS = 3
_NUM_PROBE_ITEMS = 48

# Weights expand to roughly 20x their stored size during sorting.
_BYTES_PER_TASK = 8 << 20


def _alias_as_other(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr("id AS other", "feature", "weight AS other_weight")


def _compute_dot_products(matches: DataFrame) -> DataFrame:
    dot_product = F.sum(col("weight") * col("other_weight")).alias("similarity")
    return (
        matches.where(col("id") != col("other")).groupBy("id", "other").agg(dot_product)
    )


def _select_top_neighbours(similarities: DataFrame, k: int) -> DataFrame:
    return top_k_rows(similarities, [desc("similarity"), "other"], k, ["id"])


def _generate_candidate_pairs(
    top_features: DataFrame, top_items: DataFrame, per_item: int
) -> DataFrame:
    """Return each item's best candidates by joining its top features to their top items."""
    postings = collect_list(struct("other", "other_weight")).alias("listed")
    inverted_index = _alias_as_other(top_items).groupBy("feature").agg(postings)
    # Explode the posting lists after repartitioning by query item, so matches are never shuffled.
    num_partitions = estimate_task_count(top_features, _BYTES_PER_TASK // per_item)
    queries = join_lookup(top_features, inverted_index, "feature").repartition(
        num_partitions, "id"
    )
    matches = queries.select("id", "weight", inline("listed"))
    return _select_top_neighbours(_compute_dot_products(matches), per_item).select(
        "id", "other"
    )


def _packed(weights: DataFrame, features: DataFrame, num_partitions: int) -> DataFrame:
    """Pack shared features into arrays, one row per item and ``part``, highest weight first."""
    part_counts = weights.groupBy("item").agg(
        num_vector_parts(count("*")).alias("parts")
    )
    scaled_weight = col("weight") * coalesce("scale", lit(1.0))
    weight = col("weight").cast("double").alias("weight")
    entry = struct((-scaled_weight).alias("order"), "number", weight, "scale")
    return (
        join_with_key_counts(weights, features, "feature", "count", how="left")
        .where(col("item").isNotNull())
        .join(broadcast(part_counts.where("parts > 1")), "item", "left")
        .fillna({"parts": 1, "number": 0})
        .withColumn("part", col("number") % col("parts"))
        .withColumn("is_shared", col("count") > 1)
        .repartition(num_partitions, "item", "part")
        .groupBy("item", "part", "parts")
        .agg(
            sqrt(F.sum(scaled_weight * scaled_weight)).alias("length"),
            count("*").alias("size"),
            # A feature unique to one item contributes to its norm but not to any dot product.
            sort_array(collect_list(when(col("is_shared"), entry))).alias("entries"),
        )
        .selectExpr(
            *(
                "item",
                "part",
                "parts",
                "length",
                "size",
                "monotonically_increasing_id() AS id",
            ),
            *(
                "entries.number AS features",
                "entries.weight AS values",
                "entries.scale AS scales",
            ),
        )
    )


def _explode_vectors(packed: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode packed vectors into ``id``, ``feature``, normalized ``weight`` and ``scale``.

    If ``limit`` is set, only the first ``limit`` entries of each row are returned.
    """
    array_cols = ["features", "values", "scales"]
    if limit:
        array_cols = [F.slice(name, 1, limit).alias(name) for name in array_cols]
    return packed.select("id", "length", inline(arrays_zip(*array_cols))).selectExpr(
        "id",
        "features AS feature",
        "values * scales / length AS weight",
        "scales AS scale",
    )


class _VectorSpace:
    """Unit vectors stored as arrays, with a long-format view (``id``, ``feature``, ``weight``)."""

    def __init__(self, weights: DataFrame, scales: DataFrame | None):
        parallelism = weights.sparkSession.sparkContext.defaultParallelism
        self._tasks = max(
            parallelism, estimate_source_bytes(weights) // _BYTES_PER_TASK
        )
        features = weights.groupBy("feature").count()
        if scales is None:
            features = features.withColumn("scale", lit(1.0))
        else:
            features = features.join(scales, "feature")
        self._features = materialize(
            features.withColumn("number", monotonically_increasing_id())
        )
        packed = materialize(_packed(weights, self._features, self._tasks))
        self.items = materialize(
            packed.groupBy("item", "parts").agg(
                F.min("id").alias("id"),
                sqrt(F.sum(F.pow("length", 2))).alias("length"),
                F.sum("size").alias("size"),
            )
        )
        # Only the few multi-part items have an id and norm that differ from the row-level values.
        multipart = self.items.where("parts > 1").select(
            "item", struct("id", "length").alias("all")
        )
        self._packed = packed.join(broadcast(multipart), "item", "left").withColumns(
            {name: coalesce(col("all")[name], name) for name in ("id", "length")}
        )
        self.vectors = _explode_vectors(self._packed).drop("scale")

    def heaviest(self, limit: int, item_ids: DataFrame | None) -> DataFrame:
        """Return each item's top ``limit`` features by weight, for ``item_ids`` only if given."""
        top_features = _explode_vectors(self._packed, limit).drop("scale")
        if item_ids is not None:
            top_features = top_features.join(item_ids, "id", "left_semi")
        return materialize(
            top_k_rows(top_features, [desc("weight"), "feature"], limit, ["id"])
        )

    def champions(self, limit: int) -> DataFrame:
        """Return each feature's champion list: its top ``limit`` items by weight."""
        return top_k_rows(self.vectors, [desc("weight"), "id"], limit, ["feature"])

    def _products(self, pairs: DataFrame, targets: DataFrame) -> DataFrame:
        """Compute the ``similarity`` between unit query vectors and ``targets`` for each pair.

        Target values must include the scale factors of both sides. This lets query vectors be
        shuffled with their raw weights, which are often small counts and compress well.
        """
        queries = self._packed.select("id", "features", "values")
        products = compute_pair_dot_products(pairs, queries, targets, self._tasks).join(
            self.items, "id"
        )
        return products.selectExpr("id", "other", "product / length AS similarity")

    def central_pairs(self) -> DataFrame:
        """Pair every item with the few items closest to the centroid."""
        num_parts = num_vector_parts(lit(self._features.count()))
        centroid_id = lit(-1).cast("bigint")
        centroid = (
            _explode_vectors(self._packed)
            .groupBy("feature")
            .agg(F.sum(col("weight") * col("scale")).alias("total"))
            .groupBy(
                centroid_id.alias("other"), (col("feature") % num_parts).alias("part")
            )
            .agg(collect_list(struct("feature", "total")).alias("entries"))
            .selectExpr(
                "other",
                "part",
                "entries.feature AS features",
                "entries.total AS values",
            )
        )
        pairs = self.items.select(
            "id", centroid_id.alias("other"), num_parts.alias("parts")
        )
        scores = self._products(pairs, materialize(centroid))
        central_items = scores.orderBy(desc("similarity"), "id").take(
            _NUM_CENTRAL_ITEMS
        )
        central_ids = lit([row.id for row in central_items]).cast("array<bigint>")
        return self.items.select("id", explode(central_ids).alias("other"))

    def similarities(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact cosine similarity of each pair of distinct items that share a feature.

        Pairs are returned in both directions. The smaller vector is looked up in the larger one,
        so a very large item that is a candidate for every item is not replicated per pair.
        """

        def get_item_sizes(id_col: str) -> DataFrame:
            sizes = self.items.select("id", struct("size", "id", "parts"))
            return sizes.toDF(id_col, f"{id_col}_size")

        pairs = pairs.where("id <> other")
        size_cols = ("id_size", "other_size")
        ordered_pairs = (
            join_lookup(
                pairs.join(get_item_sizes("id"), "id"), get_item_sizes("other"), "other"
            )
            .select(
                least(*size_cols).alias("smaller"), greatest(*size_cols).alias("larger")
            )
            .selectExpr("smaller.id", "larger.id AS other", "larger.parts")
            .distinct()
        )
        values_expr = (
            "zip_with(values, scales, (value, scale) -> value * scale * scale / length)"
        )
        targets = self._packed.selectExpr(
            "id AS other", "part", "features", f"{values_expr} AS values"
        )
        both_directions = stack(lit(2), "id", "other", "other", "id").alias(
            "id", "other"
        )
        return self._products(ordered_pairs, targets).select(
            both_directions, "similarity"
        )

    def exact_for_probes(self, k: int) -> DataFrame:
        """Return the exact ``k`` nearest neighbours for a fixed-size pseudo-random item sample."""
        probes = broadcast(self.items.orderBy(xxhash64("item")).limit(_NUM_PROBE_ITEMS))
        probe_vectors = self.vectors.join(probes, "id", "left_semi")
        matches = join_lookup(_alias_as_other(self.vectors), probe_vectors, "feature")
        return materialize(_select_top_neighbours(_compute_dot_products(matches), k))


def _compute_search_quality(approx: DataFrame, exact: DataFrame) -> float:
    """Return the probe items' total similarity in ``approx`` as a fraction of that in ``exact``."""

    def sum_similarity(df: DataFrame) -> Column:
        return df.agg(zeroifnull(F.sum("similarity"))).scalar()

    probe_results = approx.join(broadcast(exact), "id", "left_semi")
    actual, ideal = (
        approx.sparkSession.range(1)
        .select(sum_similarity(probe_results), sum_similarity(exact))
        .first()
    )
    return actual / ideal if ideal else 1.0


def find_nearest_neighbours(
    weights: DataFrame,
    k: int,
    min_quality: float = 0.88,
    breadth: int = 24,
    max_expansions: int = 4,
    scales: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``k`` rows per ``item`` with ``rank``, ``neighbour`` and cosine ``similarity``.

    ``weights`` must have ``item``, ``feature`` and a positive ``weight``. The search starts at
    ``breadth`` and doubles it until the probe items' total similarity reaches ``min_quality``
    (below 1) times that of their true nearest neighbours. Similarities are exact and no pair is
    scored twice. An item is no longer searched after two consecutive passes without improvement.
    ``max_expansions`` bounds the work per item; a warning is logged if the limit is reached
    before ``min_quality``.

    ``scales``, if given, must map every ``feature`` to a positive ``scale`` for its weights.
    """
    if not 0 <= min_quality < 1:
        raise ValueError("min_quality must be at least 0 and below 1")
    space = _VectorSpace(weights, scales)
    exact = space.exact_for_probes(k)
    scored = exact.limit(0).withColumnRenamed("rank", "step")
    active_items = None
    for step in range(max_expansions + 1):
        top_features = space.heaviest(breadth << step, active_items)
        top_items = space.champions(breadth << step)
        pairs = _generate_candidate_pairs(
            top_features, top_items, (k + _NUM_CENTRAL_ITEMS) << step
        )
        if step:
            pairs = pairs.join(scored, ["id", "other"], "left_anti")
        else:
            pairs = pairs.unionByName(space.central_pairs())
        new_scores = space.similarities(materialize(pairs)).withColumn(
            "step", lit(step)
        )
        scored = scored.unionByName(materialize(new_scores))
        neighbours = materialize(_select_top_neighbours(scored, k))
        quality = _compute_search_quality(neighbours, exact)
        logger.info(
            "neighbour search at breadth %d reached quality %.3f",
            breadth << step,
            quality,
        )
        if quality >= min_quality:
            break
        if step:
            active_items = neighbours.where(col("step") >= step - 1).join(
                top_features, "id", "left_semi"
            )
    else:
        logger.warning(
            "the neighbour search stayed below %.2f; raise its breadth", min_quality
        )
    item_lookup = space.items.select(
        col("id").alias("other"), col("item").alias("neighbour")
    )
    result = join_lookup(neighbours, item_lookup, "other").join(space.items, "id")
    return result.select("item", "rank", "neighbour", "similarity")


def find_related_docs(doc_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return ``doc``, ``other_doc`` and the cosine ``similarity`` of their full TF-IDF vectors."""
    doc_counts = materialize(doc_counts)
    weights = doc_counts.selectExpr("doc AS item", "word AS feature", "cnt AS weight")
    scales = compute_idf(doc_counts).toDF("feature", "scale")
    neighbours = find_nearest_neighbours(weights, k, scales=scales)
    return neighbours.drop("rank").toDF("doc", "other_doc", "similarity")
