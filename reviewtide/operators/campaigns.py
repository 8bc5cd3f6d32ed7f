"""Detection of URL groups that receive bursts of negative reviews in the same minutes.

A self-join on minute would be quadratic when many URLs have a burst in the same minute. Exact link
counts are computed without it:

* URLs with identical sets of shared minutes are collapsed into one *cohort*, weighted by its URL count.
* Cohorts with fewer minute subsets than candidate matches use subset enumeration. Inclusion-exclusion over
  the URL count per subset gives the link counts among these cohorts without generating pairs.
* Only the remaining cohorts use an inverted index lookup. The resulting pairs are aggregated immediately,
  and each connected components pass receives just one edge per cohort or group.
"""

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.scores import has_low_positive_share
from reviewtide.functions.times import MINUTE, window_index
from reviewtide.operators.graph import connected_components
from reviewtide.operators.scaling import materialize, with_group_totals
from reviewtide.operators.statistics import merge_statistics

# Subsets are always enumerated for cohorts with minute counts up to the low threshold, and never above the high one.
LOW_MINUTE_THRESHOLD = 8
HIGH_MINUTE_THRESHOLD = 20
# Number of salt buckets per minute in the lookup join.
TASKS_PER_MINUTE = 64


def detect_campaign_groups(
    usable_stats: DataFrame,
    min_reviews: int = 10,
    max_positive_share: float = 0.25,
    min_shared: int = 3,
) -> DataFrame:
    """Group URLs that share at least ``min_shared`` minutes of high-volume, mostly negative reviews."""
    minute_stats = merge_statistics(
        usable_stats, "url", window_index("first_date", MINUTE).alias("minute")
    )
    return find_linked_groups(
        minute_stats.filter(has_low_positive_share(min_reviews, max_positive_share)),
        min_shared,
    )


def find_linked_groups(
    bursts: DataFrame,
    min_shared: int,
    low_threshold: int = LOW_MINUTE_THRESHOLD,
    high_threshold: int = HIGH_MINUTE_THRESHOLD,
) -> DataFrame:
    """Return each linked URL with its group and link count. Expects distinct (``url``, ``minute``) rows."""
    urls = materialize(
        _collect_shared_minutes(bursts).filter(F.size("minutes") >= min_shared)
    ).withColumn("one", F.lit(1))
    urls = materialize(
        with_group_totals(
            urls, ["minutes"], "url", cohort=(F.min, "url"), urls=(F.sum, "one")
        )
    )
    cohorts = urls.filter(F.col("url") == F.col("cohort")).select(
        "cohort", "minutes", "urls"
    )
    cohorts = materialize(
        _with_join_strategy(cohorts, min_shared, low_threshold, high_threshold)
    )
    edges = _find_links_by_subset(cohorts, min_shared)
    needs_lookups = not cohorts.filter(~F.col("has_few")).isEmpty()
    if needs_lookups:
        lookup_edges = _find_links_by_lookup(
            cohorts.withColumn("root", F.lit(None).cast("string")), min_shared
        )
        edges = edges.union(
            lookup_edges.groupBy("cohort").agg(F.min("partner"), F.sum("reach"))
        )
    edges = materialize(edges)

    # The summed reach includes the cohort's own URLs, so subtract 1 to exclude the self-link.
    link_counts = (
        edges.groupBy("cohort")
        .agg((F.sum("reach") - 1).alias("links"))
        .filter(F.col("links") > 0)
    )
    components = connected_components(
        edges.select(F.col("cohort").alias("node"), F.col("partner").alias("other"))
    )
    while (
        needs_lookups
        and not (
            cross_edges := materialize(
                _find_cross_group_edges(cohorts, components, min_shared)
            )
        ).isEmpty()
    ):
        components = connected_components(cross_edges.union(components))
    linked_urls = materialize(
        urls.join(
            materialize(
                link_counts.join(
                    components.withColumnRenamed("node", "cohort"), "cohort", "left"
                )
            ),
            "cohort",
        )
        .withColumn("group_url", F.coalesce("root", "cohort"))
        .select("url", "group_url", "links", "hit_minutes", "one")
    )
    return with_group_totals(
        linked_urls, ["group_url"], "url", group_size=(F.sum, "one")
    ).select("url", "group_url", "group_size", "links", "hit_minutes")


def _collect_shared_minutes(bursts: DataFrame) -> DataFrame:
    """Count each URL's ``hit_minutes`` and collect the ``minutes`` shared with other URLs, least frequent first."""
    bursts = materialize(bursts.select("url", "minute"))
    urls_per_minute = materialize(
        bursts.groupBy("minute").agg(F.count("*").alias("crowd"))
    )
    shared_minutes = F.collect_list(
        F.when(F.col("crowd") > 1, F.struct("crowd", "minute"))
    )
    return (
        bursts.join(urls_per_minute, "minute")
        .groupBy("url")
        .agg(
            F.count("*").alias("hit_minutes"),
            F.sort_array(shared_minutes)["minute"].alias("minutes"),
        )
    )


def _with_join_strategy(
    cohorts: DataFrame, min_shared: int, low_threshold: int, high_threshold: int
) -> DataFrame:
    """Add ``has_few``, which flags cohorts for which subset enumeration is cheaper than candidate lookup."""
    size = F.size("minutes")
    postings = cohorts.select(
        "cohort", size.alias("size"), F.posexplode("minutes").alias("place", "minute")
    )
    probes = postings.filter(
        (F.col("size") > low_threshold) & (F.col("place") <= F.col("size") - min_shared)
    )
    cohorts_per_minute = postings.groupBy("minute").count()
    candidate_counts = (
        probes.join(cohorts_per_minute, "minute")
        .groupBy("cohort")
        .agg(F.sum("count").alias("candidates"))
    )
    use_subsets = (size <= low_threshold) | (
        (size <= high_threshold) & (F.pow(2, size) < F.col("candidates"))
    )
    return cohorts.join(candidate_counts, "cohort", "left").select(
        *cohorts.columns, use_subsets.alias("has_few")
    )


def _find_cross_group_edges(
    cohorts: DataFrame, components: DataFrame, min_shared: int
) -> DataFrame:
    """Return up to one cross-component edge per cohort. Merging these at least halves the incomplete components."""
    labeled = cohorts.join(components.toDF("cohort", "root"), "cohort", "left")
    labeled = labeled.withColumn("root", F.coalesce("root", "cohort"))
    return (
        _find_links_by_lookup(labeled, min_shared)
        .groupBy("cohort")
        .agg(F.min("partner"))
        .toDF("node", "other")
    )


def _find_links_by_subset(cohorts: DataFrame, min_shared: int) -> DataFrame:
    """Return links among ``has_few`` cohorts as ``cohort``, ``partner`` and ``reach`` (a signed partial URL count).

    The number of sets that share at least k elements with a set is the sum, over its subsets T of
    k or more elements, of (-1)^(|T|-k) * C(|T|-1, k-1) * (the number of sets that contain T).
    """
    sizes = range(min_shared, min_shared + 31)
    coefficients = F.lit(
        [(-1) ** (size - min_shared) * comb(size - 1, min_shared - 1) for size in sizes]
    )
    masks = F.sequence(F.lit(1), F.pow(2, F.size("minutes")).cast("int") - 1)
    subset = F.filter("minutes", lambda _, position: F.getbit("mask", position) == 1)
    subsets = (
        cohorts.filter("has_few")
        .withColumn("mask", F.explode(masks))
        .filter(F.bit_count("mask") >= min_shared)
        .select("cohort", "urls", subset.alias("subset"))
    )
    return (
        with_group_totals(
            subsets,
            ["subset"],
            "cohort",
            holders=(F.sum, "urls"),
            partner=(F.min, "cohort"),
        )
        .groupBy("cohort", "partner")
        .agg(
            F.sum(coefficients[F.size("subset") - min_shared] * F.col("holders")).alias(
                "reach"
            )
        )
    )


def _find_links_by_lookup(cohorts: DataFrame, min_shared: int) -> DataFrame:
    """Return ``cohort``, ``partner`` and ``reach`` for linked pairs where at least one cohort is not ``has_few``.

    Uses prefix filtering: a match must still share a minute after any ``min_shared - 1`` are dropped,
    so each cohort skips its most frequent minutes. Pairs known to have the same ``root`` are excluded.
    """
    probes = cohorts.filter(~F.col("has_few")).select(
        "cohort",
        F.coalesce("root", F.lit("")).alias("group"),
        F.explode(F.slice("minutes", 1, F.size("minutes") - (min_shared - 1))).alias(
            "minute"
        ),
        F.pmod(F.xxhash64("cohort"), F.lit(TASKS_PER_MINUTE)).alias("salt"),
    )
    postings = cohorts.select(
        F.col("cohort").alias("partner"), "root", F.explode("minutes").alias("minute")
    )
    partners = cohorts.drop("root").toDF(
        "partner", "partner_minutes", "partner_urls", "partner_has_few"
    )
    # A has_few partner does not probe the index itself, so the reverse edge supplies its count.
    reverse_edge = (
        "partner",
        "cohort",
        F.when(F.col("partner_has_few"), F.col("urls")).otherwise(0),
    )
    return (
        postings.join(probes.drop("cohort").distinct(), "minute")
        .filter(~F.col("root").eqNullSafe(F.col("group")))
        .join(probes, ["minute", "salt", "group"])
        .select("cohort", "partner")
        .distinct()
        .join(partners, "partner")
        .join(cohorts, "cohort")
        .filter(F.size(F.array_intersect("minutes", "partner_minutes")) >= min_shared)
        .select(
            F.stack(F.lit(2), "cohort", "partner", "partner_urls", *reverse_edge).alias(
                "cohort", "partner", "reach"
            )
        )
    )
