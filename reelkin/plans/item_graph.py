"""Jobs for item-item distances and the similarity chain built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, percentile_approx, posexplode, zeroifnull

from reelkin.operators import chain, components, item_graph, item_pairs
from reelkin.operators.catalog import with_titles
from reelkin.operators.item_graph import add_reverse_edges
from reelkin.operators.ratings import counts
from reelkin.plans.inputs import Inputs
from reelkin.sources.lines import read_lines
from reelkin.sources.rating_files import TEXT
from reelkin.sources.rating_store import RatingStore
from reelkin.sources.results import write_results
from reelkin.workspace import materialize, resolve_output_dir


def item_distances(
    spark: SparkSession, data_dir: str, min_support: int = 1
) -> DataFrame:
    """Compute the distance for every item pair with a common rater."""
    return item_pairs.compute_item_distances(
        Inputs(spark, data_dir).ratings(), min_support
    )


def update_item_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update stored item distances with the '::'-delimited batch and return the changed pairs.

    If ``output_dir`` has no rating store, it is initialized from the ratings log. Missing distances
    are computed from the stored ratings.
    """
    inputs = Inputs(spark, data_dir)
    store = RatingStore(spark, resolve_output_dir(spark, output_dir))
    if not store.exists():
        store.build(inputs.table("ratings"))
    store.keep_distances()
    return store.add_lines(
        store.accept(read_lines(spark, inputs.path("rating_text_lines")), TEXT)
    )


def item_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each item's full adjacency list, sorted by ascending distance."""
    return item_graph.build_adjacency_lists(
        add_reverse_edges(Inputs(spark, data_dir).item_pairs())
    )


def nearest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's nearest neighbor by raw distance."""
    edges = add_reverse_edges(Inputs(spark, data_dir).item_pairs())
    return item_graph.find_nearest_items(edges).drop("rank")


def similar_titles(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Build a "more like this" list for each movie from pairs that meet the minimum support."""
    inputs = Inputs(spark, data_dir)
    titles = inputs.titles()
    pairs = item_pairs.compute_item_distances(
        inputs.ratings().join(titles, "item_id", "left_semi")
    )
    similar_items = item_graph.find_similar_items(pairs, top_n)
    similar_movies = similar_items.join(
        titles.withColumnRenamed("item_id", "dst"), "dst"
    )
    return similar_movies.select(
        "src", "rank", "dst", "title", "mean_sq_diff", "support"
    )


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every item pair over its common raters."""
    return item_pairs.compute_item_correlations(Inputs(spark, data_dir).ratings())


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-rating graph; a chain stays within one component."""
    return components.item_components(Inputs(spark, data_dir).ratings())


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the percentiles of item distances, for choosing initial band centers.

    The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    probabilities = [percent / 100 for percent in range(1, 100)]
    pairs = Inputs(spark, data_dir).item_pairs()
    summary = pairs.agg(
        percentile_approx("distance", probabilities, accuracy).alias("distances"),
        count("*").alias("n_pairs"),
    )
    quantiles = summary.select(
        posexplode("distances").alias("position", "distance"), "n_pairs"
    )
    return quantiles.select(
        (col("position") + 1).alias("percent"), "distance", "n_pairs"
    )


def approx_frequent_pair_distances(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Compute distances for frequently co-rated item pairs without computing every rare pair."""
    pairs = item_pairs.compute_frequent_pair_distances(
        Inputs(spark, data_dir).ratings(), min_share
    )
    return pairs.select("src", "dst", "support", "distance")


def anchor_edges(
    spark: SparkSession, data_dir: str, anchor: int | None = None
) -> DataFrame:
    """Return each item's shortest edge incident to the anchor, and flag the chain's seed edge.

    The anchor defaults to the lowest item ID with edges. Only the anchor's pairs are computed.
    """
    ratings = Inputs(spark, data_dir).ratings()
    anchor = item_graph.find_min_linked_item(ratings) if anchor is None else anchor
    pairs = materialize(
        item_pairs.compute_anchor_distances(ratings, anchor).drop("support")
    )
    seed_src = item_graph.get_seed_edge(pairs, anchor).select("src").scalar()
    return item_graph.get_anchor_edges(pairs, anchor).withColumn(
        "is_seed", col("src") == seed_src
    )


def anchor_rating_diffs(
    spark: SparkSession, data_dir: str, anchor: int | None = None
) -> DataFrame:
    """Break the anchor's distances down into each common rater's squared rating difference."""
    ratings = Inputs(spark, data_dir).ratings()
    anchor = item_graph.find_min_linked_item(ratings) if anchor is None else anchor
    return item_pairs.compute_anchor_diffs(ratings, anchor)


def likeness_chain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: int | None = None,
) -> DataFrame:
    """Build the greedy similarity chain over the item graph and write its edges."""
    edges = chain.build_chain_edges(Inputs(spark, data_dir).item_pairs(), start)
    return write_results(edges, f"{resolve_output_dir(spark, output_dir)}/chain")


def likeness_walks(
    spark: SparkSession, data_dir: str, max_steps: int = 10
) -> DataFrame:
    """Return the first ``max_steps`` steps of the similarity chain starting from each item."""
    return chain.build_similarity_walks(
        add_reverse_edges(Inputs(spark, data_dir).item_pairs()), max_steps
    )


def likeness_playlists(
    spark: SparkSession, data_dir: str, max_steps: int = 10
) -> DataFrame:
    """Build a "watch next" playlist for each movie from its walk, in first-visit order."""
    titles = Inputs(spark, data_dir).titles()
    walks = likeness_walks(spark, data_dir, max_steps)
    catalog_steps = walks.join(
        titles.withColumnRenamed("item_id", "dst"), "dst", "left_semi"
    )
    return with_titles(chain.get_first_visits(catalog_steps), titles)


def edges_outside_chain(
    spark: SparkSession, data_dir: str, start: int | None = None
) -> DataFrame:
    """Return the edges not in the chain, which item-based recommendations never use."""
    return chain.find_unused_edges(Inputs(spark, data_dir).item_pairs(), start)


def chain_coverage(
    spark: SparkSession, data_dir: str, start: int | None = None
) -> DataFrame:
    """Compute each item's degree and the number of its edges that the chain traverses.

    An item with no traversed edges is not recommended by any band.
    """
    pairs = materialize(Inputs(spark, data_dir).item_pairs())
    degrees = counts(add_reverse_edges(pairs), ["src"], "degree")
    unused_counts = counts(chain.find_unused_edges(pairs, start), ["src"], "n_unused")
    n_followed = col("degree") - zeroifnull("n_unused")
    return degrees.join(unused_counts, "src", "left").select(
        col("src").alias("item_id"), "degree", n_followed.alias("n_followed")
    )
