"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a Hamming radius of each other if and only if some variant is within
half that radius of both. Each fingerprint therefore emits its ball of variants, the variants are
shuffled, and collisions produce the edges. No edge is missed, and fingerprints are compared only
when they collide.

Variants are shuffled in bundles. The partition key is their *route*, an XOR fold of their bits, and
one row represents all variants of a fingerprint that share a route: at radius 4, 137 rows for 2,081
variants, rising to 407 rows in a corpus of 100 billion. Bundles are expanded after the shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from quayline.llm.batches import (
    to_utf8_bytes,
    concat_ranges,
    find_run_starts,
    make_text_udf,
    rebatch_by_key,
)
from quayline.operators.components import connected_components
from quayline.operators.joins import Lookup, skew_join
from quayline.session import materialise, materialise_with_metrics

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42

# Routes get more bits as the corpus grows, so that the variants of one route fit in memory.
MIN_ROUTE_BITS = 16
VARIANTS_PER_ROUTE = 1 << 20


def fingerprint(column: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text's word shingles, keeping repeats and ignoring ASCII case.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words
    hash to 0, and tied bits are set to 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(
        to_utf8_bytes(column)
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest ID in the connected component. Texts are never truncated; null and empty texts
    form one group. Duplicate rows and null IDs are preserved, and ``component_id`` is null only if
    all IDs in the component are. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    fingerprints_df = _materialise_fingerprints(documents, shingle_words)
    clustered_df = _cluster_fingerprints(fingerprints_df, max_distance)
    component_ids_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    labelled_df = skew_join(clustered_df, component_ids_df, ["component"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints_df, labelled_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group of :func:`near_duplicate_groups`.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by a hash of all
    columns, and identical rows are deduplicated. All columns are preserved, regardless of name.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").alias("id"),
        xxhash64(struct("*").cast("string")).alias("content"),
    )
    keyed_df = documents.select(
        row_key.alias("doc_id"), "text", struct("*").alias("row")
    )
    fingerprints_df = _materialise_fingerprints(keyed_df, shingle_words)
    clustered_df = _cluster_fingerprints(fingerprints_df, max_distance)
    canonical_keys_df = clustered_df.groupBy("component").agg(
        F.min("first").alias("doc_id")
    )
    deduplicated_df = _deduplicate_by_doc_id(keyed_df.drop("text"), fingerprints_df)
    # A shuffle hash join builds on the keys and streams the texts, so none is buffered or sorted.
    return deduplicated_df.join(
        canonical_keys_df.hint("shuffle_hash"), "doc_id", "semi"
    ).select("row.*")


def build_hamming_edges(
    fingerprints_df: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Build (``low``, ``high``) edges between ``num_fingerprints`` distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance``, but dense
    clusters become star graphs, so a fingerprint never has more edges to lower values than variants.
    """
    ball = _HammingBall(max_distance, num_fingerprints)
    fingerprint_col = col("fingerprint")
    route = reduce(
        Column.bitwiseXOR,
        (shiftrightunsigned(fingerprint_col, bit) for bit in ball.folds),
    )
    bundles_df = fingerprints_df.select(
        fingerprint_col, explode(lit(ball.bundle_routes.tolist())).alias("bundle")
    )
    return (
        bundles_df.select(
            fingerprint_col,
            route.bitwiseXOR(col("bundle")).bitwiseAND(ball.route_mask).alias("route"),
        )
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(ball.links, "low long, high long")
    )


def _materialise_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    return materialise(documents.select("doc_id", fingerprint_col))


def _deduplicate_by_doc_id(df: DataFrame, fingerprints_df: DataFrame) -> DataFrame:
    """Keep one ``row`` per ``doc_id``, aggregating only keys duplicated in ``fingerprints_df``."""
    counts_df = fingerprints_df.groupBy("doc_id").count()
    duplicate_keys = Lookup(counts_df.filter("count > 1").select("doc_id"), ["doc_id"])
    deduplicated_df = (
        duplicate_keys.join(df, "semi").groupBy("doc_id").agg(first("row").alias("row"))
    )
    return duplicate_keys.join(df, "anti").unionByName(deduplicated_df)


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ID (``first``) and ``component``."""
    distinct_df, metrics = materialise_with_metrics(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        count=count("*"),
    )
    edges_df = build_hamming_edges(distinct_df, metrics["count"], max_distance)
    components_df = connected_components(edges_df, "low", "high").withColumnRenamed(
        "node", "fingerprint"
    )
    return distinct_df.join(components_df, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row_index, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row_index] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


class _HammingBall:
    """Bit-flip masks within half a radius, bundled by how they change a fingerprint's route."""

    def __init__(self, radius: int, num_fingerprints: int):
        self.radius = radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for num_bits in range((radius + 1) // 2 + 1)
            for bits in combinations(range(64), num_bits)
        ]
        num_routes = num_fingerprints * len(flip_masks) // VARIANTS_PER_ROUTE
        route_bits = max(MIN_ROUTE_BITS, num_routes.bit_length())
        self.folds = range(0, 64, route_bits)
        self.route_mask = (1 << route_bits) - 1
        self.flips = np.array(sorted(flip_masks, key=self.route), np.uint64)
        self.bundle_routes, self.bundle_starts, self.bundle_sizes = np.unique(
            self.route(self.flips), return_index=True, return_counts=True
        )

    def route(self, values):
        return (
            reduce(lambda a, b: a ^ b, (values >> bit for bit in self.folds))
            & self.route_mask
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Expand each route's bundles and yield edges between fingerprints sharing a variant."""
        for batch in rebatch_by_key(batches, "route"):
            fingerprints, routes = (
                column.to_numpy().view(np.uint64) for column in batch.columns
            )
            bundle_indices = np.searchsorted(
                self.bundle_routes, routes ^ self.route(fingerprints)
            )
            sizes = self.bundle_sizes[bundle_indices]
            source_fingerprints = np.repeat(fingerprints, sizes)
            variants = (
                source_fingerprints
                ^ self.flips[concat_ranges(self.bundle_starts[bundle_indices], sizes)]
            )
            sorted_variants = np.sort(variants)
            shared_variants = sorted_variants[1:][
                sorted_variants[1:] == sorted_variants[:-1]
            ]
            collision_indices = pc.indices_nonzero(
                pc.is_in(variants, pa.array(shared_variants))
            ).to_numpy()
            low, high = self._stars(
                variants[collision_indices], source_fingerprints[collision_indices]
            )
            yield pa.record_batch(
                {"low": low.view(np.int64), "high": high.view(np.int64)}
            )

    def _stars(
        self, variants: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each variant's fingerprints with the lowest one and return unique, verified pairs.

        A pair can collide on several variants. It is emitted only for the variant reached by
        flipping the pair's lowest differing bits in the lower fingerprint, which deduplicates edges
        without another shuffle. If an even lower fingerprint shares that variant, both endpoints
        are within the radius of that fingerprint.
        """
        half_radius = self.radius // 2
        order = np.lexsort(
            (
                fingerprints,
                np.bitwise_count(variants ^ fingerprints) > half_radius,
                variants,
            )
        )
        variants = variants[order]
        fingerprints = fingerprints[order]
        starts = find_run_starts(variants)
        hubs = np.repeat(
            fingerprints[starts], np.diff(starts, append=len(fingerprints))
        )
        diff_bits = hubs ^ fingerprints
        is_within_radius = (hubs < fingerprints) & (
            np.bitwise_count(diff_bits) <= self.radius
        )
        for _ in range(half_radius):
            diff_bits &= diff_bits - 1
        edge_mask = is_within_radius & (variants == fingerprints ^ diff_bits)
        return hubs[edge_mask], fingerprints[edge_mask]
