"""Exact Jaccard similarity self-join on documents' word shingles, using T-occurrence search.

1. Exact duplicates are removed. Shingles unique to one text are dropped, and texts with too few
   remaining shingles to reach the threshold are pruned.
2. The remaining sets are sorted by minimum hash and partitioned into bounded-size shards, so similar
   sets are usually co-located. Each shard is an inverted index, searched with DivideSkip.
3. Prefix filtering: two similar sets must share one of their rarest shingles (Xiao et al., WWW 2008),
   so each set is queried only against shards that contain one of its rarest shingles.

When computing connected components, searches between already connected sets are skipped, which
keeps the cost close to linear for very large near-duplicate clusters.

ASCII letters are lowercased. A text shorter than the shingle size yields one shingle of all its words.
A text with no words has no shingles and matches nothing. Shingles are compared by 64-bit hash.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    from_list_array,
    bounds_to_group_ids,
    unique_per_group,
    group_sums,
    mix64,
    concat_ranges,
    to_list_array,
)
from reviewtide.llm.divide_skip import InvertedIndex, ceil_fraction
from reviewtide.llm.frequencies import (
    SHARD_BYTES,
    DeduplicatedCorpus,
    FrequencyLookup,
    text_digest,
)
from reviewtide.llm.runtime import (
    Workspace,
    repartition_for_compute,
    unwrap_row_struct,
    row_struct,
    workspace,
)
from reviewtide.llm.texts import TextBatch
from reviewtide.operators.graph import connected_components
from reviewtide.operators.ranking import with_running_total
from reviewtide.operators.scaling import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SETS_PER_SHARD = 4096

# A node is a binary key that sorts by the text's minimum doc_id, then by its digest.
_TOKEN_SETS_SCHEMA = "digest BINARY, node BINARY, size BIGINT, prefix BIGINT, lead BIGINT, tokens ARRAY<BIGINT>"


def find_similar_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its connected component).

    Each row is a separate document: duplicate rows are preserved, and sharing an id does not connect rows.
    Rows with a null id are matched normally but are ignored when choosing the component id.
    """
    corpus, components = _JaccardJoin(
        words, Fraction(str(threshold)), shard_bytes
    ).components(docs)
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    joined = corpus.join_back(corpus.members, components)
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one full row per component, with the minimum ``doc_id``. See :func:`find_similar_components`."""
    corpus, components = _JaccardJoin(
        words, Fraction(str(threshold)), SHARD_BYTES
    ).components(docs)
    should_keep = (F.col("size") == 0) | (
        F.col("is_root") & F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    retained_keys = (
        corpus.join_back(corpus.members, components)
        .filter(should_keep)
        .select(F.struct(doc_id, "digest").alias("key"))
    )
    keyed_docs = docs.select(
        row_struct(), F.struct(doc_id, text_digest()).alias("key")
    ).dropDuplicates(["key"])
    return unwrap_row_struct(
        keyed_docs.join(retained_keys.distinct().hint("merge"), "key")
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from each input row to its text.

    Each text is identified by its minimum id. The pairs have ``doc_id``, ``other_id`` and ``similarity``; the
    mapping has ``doc_id`` and ``first_id``. The pair count is quadratic in the size of a near-duplicate cluster,
    so prefer :func:`find_similar_components`.
    """
    join = _JaccardJoin(words, Fraction(str(threshold)), shard_bytes)
    with workspace(docs.sparkSession) as scratch:
        corpus, token_sets = join.sets(docs, scratch)
        members = scratch.save(join.shards(token_sets, connect=False))
        routes = scratch.save(_route_to_shards(members))
        matches = join.visit(
            members,
            routes,
            join.all_links,
            "node BINARY, other BINARY, similarity DOUBLE",
        )
        pairs = matches.select(
            F.least("node", "other").alias("a"),
            F.greatest("node", "other").alias("b"),
            "similarity",
        )
        id_cols = _decode_doc_id("a").alias("doc_id"), _decode_doc_id("b").alias(
            "other_id"
        )
        unique_pairs = materialize(pairs.distinct().select(*id_cols, "similarity"))
        text_ids = materialize(
            token_sets.select("digest", _decode_doc_id("node").alias("first_id"))
        )
    return unique_pairs, corpus.join_back(corpus.members, text_ids).select(
        "doc_id", "first_id"
    )


@dataclass(frozen=True)
class _JaccardJoin:
    words: int
    threshold: Fraction
    shard_bytes: int

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or self.threshold.denominator > 10**6
        ):
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1] with at most six decimals."
            )

    @property
    def shard_tokens(self) -> int:
        return max(1, self.shard_bytes // 16)

    def components(self, docs: DataFrame) -> tuple[DeduplicatedCorpus, DataFrame]:
        """Return the corpus and a DataFrame of ``size``, ``component_id`` and ``is_root`` per ``digest``."""
        with workspace(docs.sparkSession) as scratch:
            corpus, token_sets = self.sets(docs, scratch)
            members = scratch.save(self.shards(token_sets, connect=True))

            def find_cross_shard_edges(
                labeled_sets: DataFrame, routes: DataFrame
            ) -> DataFrame:
                remote_routes = scratch.save(
                    routes.filter(F.col("shard") != F.col("home"))
                )
                return self.visit(
                    labeled_sets,
                    remote_routes,
                    self.new_links,
                    "node BINARY, other BINARY",
                )

            bridge_roots = connected_components(
                find_cross_shard_edges(members, _build_bridge_routes(members))
            )
            relabeled = _relabel_members(members, bridge_roots)
            roots = connected_components(
                find_cross_shard_edges(relabeled, _route_to_shards(relabeled)).union(
                    bridge_roots
                )
            )

            labels = _relabel_members(members, roots).select("node", "label")
            texts = token_sets.join(labels, "node", "left").withColumn(
                "label", F.coalesce("label", "node")
            )
            is_root = (F.col("label") == F.col("node")).alias("is_root")
            return corpus, materialize(
                texts.select(
                    "digest",
                    "size",
                    _decode_doc_id("label").alias("component_id"),
                    is_root,
                )
            )

    def sets(
        self, docs: DataFrame, scratch: Workspace
    ) -> tuple[DeduplicatedCorpus, DataFrame]:
        corpus = DeduplicatedCorpus(docs, self.shard_bytes)
        return corpus, scratch.save(
            corpus.map_with_frequencies(
                self._shingles, self._shared_sets, _TOKEN_SETS_SCHEMA
            )
        )

    def shards(self, token_sets: DataFrame, connect: bool) -> DataFrame:
        """Assign a ``shard`` and a ``label`` to each candidate set.

        If ``connect`` is true, sets connected within a shard share a label, and the most representative of them
        is flagged with ``is_scout``.
        """

        def label_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("place")
            component_ids = self._connect(shard) if connect else np.arange(len(shard))
            by_prefix_ratio = np.argsort(
                -shard["prefix"].to_numpy() / shard["size"].to_numpy(), kind="stable"
            )
            _, first_indices, counts = np.unique(
                component_ids[by_prefix_ratio], return_index=True, return_counts=True
            )
            is_representative = pa.array(
                np.isin(
                    np.arange(len(shard)), by_prefix_ratio[first_indices[counts > 1]]
                )
            )
            return shard.append_column(
                "label", shard["node"].take(component_ids)
            ).append_column("is_scout", is_representative)

        weight = F.greatest(
            F.size("tokens"), F.lit(self.shard_tokens // SETS_PER_SHARD)
        )
        candidates = token_sets.filter(F.col("prefix") > 0).drop("digest")
        candidates = candidates.withColumns(
            {"least_token": F.array_min("tokens"), "weight": weight}
        )
        sharded_sets = (
            with_running_total(
                candidates, [F.col("least_token"), F.col("node")], "weight"
            )
            .withColumn("shard", F.floor(F.col("running_total") / self.shard_tokens))
            .drop("running_total", "grand_total")
        )
        schema = f"{sharded_sets.schema.toNullable().toDDL()}, label BINARY, is_scout BOOLEAN"
        return (
            repartition_for_compute(sharded_sets, "shard")
            .groupBy("shard")
            .applyInArrow(label_shard, schema)
        )

    def visit(
        self,
        members: DataFrame,
        routes: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``search(indexed_sets, query_sets)`` per shard. Hot shards are replicated for each query partition."""
        partition_counts = routes.groupBy("shard").agg(
            F.ceil(F.sum("weight") / self.shard_tokens).alias("parts")
        )
        columns = "node", "label", "size", "tokens"
        indexed_sets = members.join(partition_counts, "shard").select(
            "shard",
            F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
            *columns,
        )
        assignments = routes.join(partition_counts, "shard").select(
            "shard", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node"
        )
        query_sets = assignments.join(members.select(*columns), "node")
        combined = indexed_sets.withColumn("is_host", F.lit(True)).unionByName(
            query_sets.withColumn("is_host", F.lit(False))
        )

        def search_partition(rows: pa.Table) -> pa.Table:
            return search(
                rows.filter(rows["is_host"]).sort_by("label"),
                rows.filter(pc.invert(rows["is_host"])),
            )

        return (
            repartition_for_compute(combined, "shard", "part")
            .groupBy("shard", "part")
            .applyInArrow(search_partition, schema)
        )

    def new_links(self, indexed_sets: pa.Table, query_sets: pa.Table) -> pa.Table:
        """Return edges between labels that preserve the connectivity of all matches between query and indexed sets."""
        labels = (
            pa.concat_tables([indexed_sets, query_sets])["label"]
            .combine_chunks()
            .dictionary_encode()
        )
        initial_ids = labels.indices.to_numpy()
        component_ids = initial_ids.copy()
        index = InvertedIndex(*_extract_token_sets(indexed_sets))
        for set_id, (tokens, size) in enumerate(
            _iter_token_sets(*_extract_token_sets(query_sets)), len(indexed_sets)
        ):
            self._unite(
                index,
                tokens,
                size,
                component_ids,
                set_id,
                np.ones(len(indexed_sets), bool),
            )
        edges = np.unique(
            np.column_stack([initial_ids, component_ids])[initial_ids != component_ids],
            axis=0,
        )
        return pa.table(
            {
                "node": labels.dictionary.take(edges[:, 0]),
                "other": labels.dictionary.take(edges[:, 1]),
            }
        )

    def all_links(self, indexed_sets: pa.Table, query_sets: pa.Table) -> pa.Table:
        index = InvertedIndex(*_extract_token_sets(indexed_sets))
        sizes = indexed_sets["size"].to_numpy()
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, (tokens, size) in enumerate(
            _iter_token_sets(*_extract_token_sets(query_sets))
        ):
            for neighbours, overlaps in index.search(
                tokens, size, self.threshold, np.ones(len(indexed_sets), bool)
            ):
                matches.append(
                    (
                        np.full(len(neighbours), query_id),
                        neighbours,
                        overlaps / (size + sizes[neighbours] - overlaps),
                    )
                )
        query_ids, neighbours, similarity = map(np.concatenate, zip(*matches))
        nodes = query_sets["node"].take(query_ids)
        neighbours = indexed_sets["node"].take(neighbours)
        return pa.table(
            {"node": nodes, "other": neighbours, "similarity": similarity}
        ).filter(pc.not_equal(nodes, neighbours))

    def _connect(self, shard: pa.Table) -> np.ndarray:
        """Return, for each set, the row index of the smallest node in its shard-local connected component."""
        tokens, bounds, sizes = _extract_token_sets(shard)
        _, inverse, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared_indices = np.flatnonzero(counts[inverse] > 1)
        token_sets = (
            tokens[shared_indices],
            np.searchsorted(shared_indices, bounds),
            sizes,
        )
        index = InvertedIndex(*token_sets)
        set_ids = np.arange(len(shard))
        component_ids = set_ids.copy()
        for set_id, (tokens, size) in enumerate(_iter_token_sets(*token_sets)):
            self._unite(index, tokens, size, component_ids, set_id, set_ids < set_id)
        by_node = pc.sort_indices(shard["node"]).to_numpy().view(np.int64)
        unique_ids, first_indices = np.unique(component_ids[by_node], return_index=True)
        return by_node[first_indices][np.searchsorted(unique_ids, component_ids)]

    def _unite(
        self,
        index: InvertedIndex,
        tokens,
        size: int,
        component_ids: np.ndarray,
        set_id: int,
        is_candidate: np.ndarray,
    ) -> None:
        """Merge the component of ``set_id`` with the components of all matching candidate sets, in place."""
        is_candidate &= component_ids[: len(is_candidate)] != component_ids[set_id]
        for match_ids, _ in index.search(tokens, size, self.threshold, is_candidate):
            should_merge = np.zeros(len(component_ids), bool)
            should_merge[component_ids[match_ids]] = True
            component_ids[should_merge[component_ids]] = component_ids[set_id]
            is_candidate &= component_ids[: len(is_candidate)] != component_ids[set_id]

    def _shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a short text's only shingle does not include words from the next text.
        offsets = sizes_to_bounds(word_counts + self.words)
        padded = np.zeros(offsets[-1] + self.words, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = texts.lower().hashes(
            words.starts, words.ends
        )
        hashes = padded[: offsets[-1]]
        for shift in range(1, self.words):
            hashes = (hashes ^ hashes >> 29) * GOLDEN_GAMMA + padded[
                shift : offsets[-1] + shift
            ]
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        return mix64(
            hashes[concat_ranges(offsets[:-1], shingle_counts)]
        ), sizes_to_bounds(shingle_counts)

    def _shared_sets(
        self, rows: pa.Table, texts: TextBatch, get_frequencies: FrequencyLookup
    ) -> pa.Table:
        """Return each text's shared ``tokens``, rarest first, or an empty list if there are too few to match.

        Any two similar sets share a token within the ``prefix`` of both and within the ``lead`` (indexing prefix)
        of the smaller set.
        """
        tokens, bounds = unique_per_group(*self._shingles(texts))
        sizes = np.diff(bounds)
        frequencies = get_frequencies(tokens)
        set_ids = bounds_to_group_ids(bounds)
        shared_counts = group_sums(frequencies > 0, bounds, np.int64)
        prefix_lengths = (
            shared_counts + 1 - np.maximum(ceil_fraction(self.threshold, sizes), 1)
        )
        token_indices = np.flatnonzero(
            (frequencies > 0) & (prefix_lengths > 0)[set_ids]
        )
        token_indices = token_indices[
            np.argsort(
                set_ids[token_indices] << 32 | frequencies[token_indices], kind="stable"
            )
        ]
        nodes = map(
            _encode_node, rows["first_id"].to_pylist(), rows["digest"].to_pylist()
        )
        return pa.table(
            {
                "digest": rows["digest"],
                "node": pa.array(nodes, pa.binary()),
                "size": sizes,
                "prefix": prefix_lengths,
                "lead": shared_counts
                + 1
                - ceil_fraction(2 * self.threshold / (1 + self.threshold), sizes),
                "tokens": to_list_array(
                    tokens[token_indices].view(np.int64),
                    sizes_to_bounds(shared_counts * (prefix_lengths > 0)),
                ),
            }
        )


def _build_bridge_routes(members: DataFrame) -> DataFrame:
    """Route each local representative to its cluster's first shard, to reconnect clusters split across shards."""
    representatives = members.filter("is_scout")
    first_shards = representatives.groupBy("least_token").agg(
        F.min("shard").alias("shard")
    )
    return representatives.select(
        "least_token", "node", "weight", F.col("shard").alias("home")
    ).join(first_shards, "least_token")


def _route_to_shards(members: DataFrame) -> DataFrame:
    """Route each ``node`` to every ``shard`` where it may match a set with a different label.

    An edge only needs to be found from one side, so a token's most frequent label is not routed for that token.
    """
    prefix_tokens = F.posexplode(F.slice("tokens", 1, "prefix")).alias(
        "position", "token"
    )
    postings = members.select(
        "node",
        "weight",
        "shard",
        "lead",
        F.xxhash64("label").alias("label"),
        prefix_tokens,
    )
    postings = postings.withColumn("leads", F.col("position") < F.col("lead"))
    posting_counts = postings.groupBy("token", "shard", "label").agg(
        F.count("*").alias("sets"), F.max("leads").alias("is_led")
    )
    token_stats = posting_counts.groupBy("token").agg(
        (F.min("label") < F.max("label")).alias("is_contested"),
        F.max(F.struct("sets", "label"))["label"].alias("resident"),
        F.sort_array(F.collect_set("shard")).alias("shards"),
        F.sort_array(F.collect_set(F.when(F.col("is_led"), F.col("shard")))).alias(
            "led_shards"
        ),
    )
    target_shards = F.when(F.col("leads"), F.col("shards")).otherwise(
        F.col("led_shards")
    )
    # A set's tokens usually map to the same shards, so deduplicate the shard lists before exploding them.
    return (
        postings.join(materialize(token_stats.filter("is_contested")), "token")
        .filter(F.col("label") != F.col("resident"))
        .select(
            "node", "weight", F.col("shard").alias("home"), target_shards.alias("shard")
        )
        .distinct()
        .withColumn("shard", F.explode("shard"))
        .distinct()
    )


def _relabel_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.toDF("label", "root"), "label", "left")
    return joined.withColumn("label", F.coalesce("root", "label")).drop("root")


def _extract_token_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return *from_list_array(table["tokens"]), table["size"].to_numpy()


def _iter_token_sets(
    tokens: np.ndarray, bounds: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    return zip(np.split(tokens, bounds[1:-1]), sizes.tolist())


def _encode_node(first_id: int | None, digest: bytes) -> bytes:
    """Encode a sortable key: a tag byte (negative, non-negative, null), the two's complement id and a digest prefix."""
    tag = 2 if first_id is None else int(first_id >= 0)
    return bytes([tag]) + (first_id or 0).to_bytes(8, "big", signed=True) + digest[:11]


def _decode_doc_id(node_col: str) -> Column:
    """Extract the document id from a key built by :func:`_encode_node`."""
    has_id = F.substring(node_col, 1, 1) != F.lit(b"\x02")
    return F.when(
        has_id, F.conv(F.hex(F.substring(node_col, 2, 8)), 16, -10).cast("long")
    )
