"""Near-duplicate document clustering with HyperMinHash.

1. Sketch every text once, and deduplicate texts with identical shingle sets to one representative.
2. Bucket the representatives by LSH band. Small buckets generate all pairs as candidates. In large
   buckets, each member is paired only with the most central member.
3. Verify candidates whose estimated similarity could reach the threshold using exact Jaccard similarity.
4. A large bucket is resolved if all its members are now connected. Members of unresolved buckets go through
   an exact prefix filter, which finds all remaining candidates without enumerating the bucket's pairs.

This avoids quadratic work, even for a million copies of a page or a million pages with the same footer.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, struct

from tractile.kernels import ragged
from tractile.llm import hyperminhash
from tractile.llm.texts import Columns, map_texts
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.graph import connected_components
from tractile.operators.skew import LookupTable, fanout_join, salted_join
from tractile.workspace import Materializer, materialize, scratch

LARGE_BUCKET_THRESHOLD = 8
MAX_MISS_PROBABILITY = 2e-6
# A pair is verified unless its estimate lies this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """The minimum Jaccard similarity (``percent``) and shingle size (``shingle_words``) for matching texts."""

    percent: int = 75
    shingle_words: int = 5

    def __post_init__(self):
        if not (10 <= self.percent <= 100 and self.shingle_words >= 1):
            raise ValueError(
                "The similarity must be 10 to 100 percent, of shingles with at least one word"
            )

    @property
    def band_width(self) -> int:
        """The largest band width whose miss probability at the threshold is at most ``MAX_MISS_PROBABILITY``."""
        miss_probs = {
            width: hyperminhash.miss_probability(self.percent / 100, width)
            for width in range(1, 33)
        }
        return max(
            width
            for width, miss_prob in miss_probs.items()
            if miss_prob <= MAX_MISS_PROBABILITY
        )

    def is_enough(self, overlap: str, size_a: str, size_b: str) -> str:
        """Build a SQL predicate for ``100 * overlap >= percent * union`` that references the overlap only once."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size_a} + {size_b})"


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit ``digest`` of the shingle set, and a ``sketch`` for each row."""

    def compute_sketches(texts: pa.Array) -> Columns:
        hashes, offsets = hyperminhash.compute_shingle_sets(texts, shingle_words)
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])),
                pa.binary(),
            ),
            "sketch": hyperminhash.serialize_sketches(
                hyperminhash.compute_registers(hashes, offsets)
            ),
        }

    return map_texts(
        docs, compute_sketches, "n_shingles bigint, digest binary, sketch binary"
    )


def _join_pair_columns(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """Join ``a_<column>`` and ``b_<column>`` on ``doc_id``. Salted, as one document may be in very many pairs."""
    for side in "ab":
        side_df = table.selectExpr(
            f"doc_id AS {side}", *(f"{column} AS {side}_{column}" for column in columns)
        )
        pairs = salted_join(pairs, side_df, [side], min_hot_rows=1000)
    return pairs


def _find_candidate_buckets(
    representatives: DataFrame, band_width: int, store: Materializer
) -> DataFrame:
    """Return ``band``, ``doc_id`` and ``size`` for each member of an LSH bucket with at least two members."""

    def compute_band_keys(sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.band_keys(
            hyperminhash.deserialize_sketches(sketches), band_width
        )
        return ragged.nest(
            pa.array(keys.ravel()), np.arange(len(keys) + 1) * keys.shape[1]
        )

    keys = apply_arrow_udf(compute_band_keys, "array<bigint>", "sketch", filtered=True)
    members = store(representatives.select("doc_id", explode(keys).alias("band")))
    bucket_sizes = store(
        members.groupBy("band").agg(expr("count(*) AS size")).filter("size > 1")
    )
    return store(salted_join(members, bucket_sizes.hint("merge"), ["band"]))


def _pairs_within_buckets(members: DataFrame) -> DataFrame:
    """Generate all pairs in each small bucket. Similar texts share many buckets, so deduplicate buckets first."""
    buckets = members.groupBy("band").agg(
        expr("sort_array(collect_list(doc_id)) AS ids")
    )
    exploded = buckets.select("ids").distinct().selectExpr("ids", "explode(ids) AS a")
    return exploded.selectExpr("a", "explode(filter(ids, id -> id > a)) AS b")


def _pairs_with_bucket_center(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's center.

    The center is the member with the largest total bucket size across bands, so it is the likeliest original.
    """
    weighted = members.selectExpr(
        "*", "sum(size) OVER (PARTITION BY doc_id) AS company"
    )
    centers = materialize(
        weighted.groupBy("band").agg(
            expr("max_by(doc_id, struct(company, doc_id)) AS centre")
        )
    )
    pairs = salted_join(members, centers, ["band"]).filter("doc_id != centre")
    return pairs.selectExpr(
        "least(doc_id, centre) AS a", "greatest(doc_id, centre) AS b"
    )


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``. Recomputing them for a few rows is cheaper than storing them for all."""

    def compute_shingles(batch: pa.Array) -> Columns:
        hashes, offsets = hyperminhash.compute_shingle_sets(batch, width)
        return {"shingles": ragged.nest(pa.array(hashes.view(np.int64)), offsets)}

    return materialize(
        map_texts(
            texts,
            compute_shingles,
            "shingles array<bigint>",
            keep=texts.drop("text").columns,
        )
    )


def _filter_by_estimated_jaccard(
    candidates: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose collision-corrected Jaccard estimate reaches the threshold, within the error margin."""
    threshold = similarity.percent / 100
    margin = ESTIMATE_MARGIN * math.sqrt(threshold * (1 - threshold))

    def may_reach_threshold(
        left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array
    ) -> pa.Array:
        left = hyperminhash.deserialize_sketches(left)
        right = hyperminhash.deserialize_sketches(right)
        estimate = hyperminhash.estimate_jaccard(
            left, right, n_left.to_numpy(), n_right.to_numpy()
        )
        return pa.array(
            estimate
            >= threshold - margin / np.sqrt(np.count_nonzero(left | right, axis=1))
        )

    pairs = _join_pair_columns(candidates, sketches, "sketch", "n_shingles")
    input_cols = "a_sketch", "b_sketch", "a_n_shingles", "b_n_shingles"
    pairs = pairs.select(
        "a",
        "b",
        apply_arrow_udf(
            may_reach_threshold, "boolean", *input_cols, filtered=True
        ).alias("plausible"),
    )
    return materialize(pairs.filter("plausible").select("a", "b"))


def _filter_by_exact_jaccard(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full shingle sets meet the Jaccard similarity threshold."""
    paired_texts = texts.join(
        pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    overlap = "size(array_intersect(a_shingles, b_shingles))"
    is_match = similarity.is_enough(overlap, "size(a_shingles)", "size(b_shingles)")
    shingled_pairs = _join_pair_columns(
        pairs, _with_shingles(paired_texts, similarity.shingle_words), "shingles"
    )
    return materialize(shingled_pairs.filter(is_match).select("a", "b"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members of buckets that still span multiple components."""
    labeled = members.join(components, "doc_id", "left")
    labeled = materialize(
        labeled.selectExpr("band", "doc_id", "coalesce(component, doc_id) AS component")
    )
    unresolved_buckets = materialize(
        labeled.groupBy("band")
        .agg(expr("min(component) < max(component) AS mixed"))
        .filter("mixed")
    )
    return (
        salted_join(labeled, unresolved_buckets, ["band"], "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def pairs_across_components(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find all cross-component candidate pairs using the prefix and positional filters of Xiao et al. (2008).

    Shingles are ordered from rare to common, and ``left`` counts those remaining from each position on.
    The overlap of two sets is bounded by ``left`` at their first shared shingle, so for a match that
    shingle must be in each set's prefix of rarest shingles.
    """
    shingle_sets = _with_shingles(texts, similarity.shingle_words)
    meets_threshold = similarity.is_enough
    tokens = shingle_sets.selectExpr(
        "doc_id", "component", "size(shingles) AS n", "explode(shingles) AS shingle"
    )
    component_counts = tokens.groupBy("shingle", "component").agg(
        expr("count(*) AS count"), expr("min(n) AS n")
    )
    shingle_stats = component_counts.groupBy("shingle").agg(
        expr("count(*) AS n_components"),
        expr("sum(count) AS frequency"),
        expr("min(n) AS smallest_n"),
        expr("max_by(component, count) AS main"),
    )
    ranked = salted_join(
        tokens,
        materialize(shingle_stats.filter("n_components > 1")).hint("merge"),
        ["shingle"],
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY doc_id ORDER BY frequency DESC, shingle DESC) AS left",
    )
    prefixes = materialize(
        ranked.filter(meets_threshold("left", "n", "greatest(left, smallest_n)"))
    )

    def as_join_side(alias: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "shingle", f"struct(doc_id, component, n, left) AS {alias}"
        )

    # Exclude each shingle's most frequent component from one side to avoid generating pairs within it.
    pairs = fanout_join(
        as_join_side("a", prefixes),
        as_join_side("b", prefixes.filter("component != main")),
        ["shingle"],
    )
    pairs = pairs.filter("a.component != b.component").filter(
        meets_threshold("least(a.left, b.left)", "a.n", "b.n")
    )
    return pairs.selectExpr(
        "least(a.doc_id, b.doc_id) AS a", "greatest(a.doc_id, b.doc_id) AS b"
    ).distinct()


def _find_duplicate_components(
    docs: DataFrame,
    representatives: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    crowded_bucket: int,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` for the representatives that have at least one match."""
    texts = materialize(
        LookupTable(members.select("doc_id").distinct(), ["doc_id"]).join(
            docs, "left_semi"
        )
    )

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        candidates = materialize(candidates)
        if candidates.isEmpty():
            return candidates
        return _filter_by_exact_jaccard(
            _filter_by_estimated_jaccard(candidates, representatives, similarity),
            texts,
            similarity,
        )

    small_buckets = members.filter(f"size <= {crowded_bucket}")
    large_buckets = members.filter(f"size > {crowded_bucket}")
    edges = verify_pairs(
        _pairs_within_buckets(small_buckets)
        .union(_pairs_with_bucket_center(large_buckets))
        .distinct()
    )
    components = materialize(connected_components(edges).toDF("doc_id", "component"))
    if (
        unresolved := materialize(_find_unresolved_members(large_buckets, components))
    ).isEmpty():
        return components
    if (
        new_edges := verify_pairs(
            pairs_across_components(texts.join(unresolved, "doc_id"), similarity)
        )
    ).isEmpty():
        return components
    return connected_components(new_edges.union(components)).toDF("doc_id", "component")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    crowded_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is the one kept.
    There are no false positives. A match right at the threshold is missed at most a few times in a million,
    and more similar pairs far less often. ``crowded_bucket``, the size above which a bucket counts as
    large, affects only how matches are found.

    Null or empty texts have no shingles and never match. Rows with a null id never match either, and are
    kept with a null component. Rows that share an id count as one document with the matches of all their texts.
    """
    docs = docs.select("doc_id", "text")
    is_matchable = "n_shingles > 0 AND doc_id IS NOT NULL"
    with scratch(docs.sparkSession) as store:
        sketches = store(sketch_documents(docs, similarity.shingle_words))
        representatives = sketches.filter(is_matchable).groupBy("digest", "n_shingles")
        representatives = store(
            representatives.agg(
                expr("min(doc_id) AS doc_id"), expr("first(sketch) AS sketch")
            )
        )

        members = _find_candidate_buckets(representatives, similarity.band_width, store)
        clusters = representatives.join(
            _find_duplicate_components(
                docs, representatives, members, similarity, crowded_bucket
            ),
            "doc_id",
            "left",
        )
        clusters = clusters.selectExpr("digest", "coalesce(component, doc_id) AS class")
        clustered = salted_join(sketches.drop("sketch"), clusters, ["digest"], "left")
        clustered = clustered.selectExpr(
            "doc_id", "n_shingles", f"IF({is_matchable}, class, doc_id) AS component_id"
        )
        return materialize(clustered.selectExpr("*", "doc_id <=> component_id AS kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by :func:`find_near_duplicates`.

    If several rows share the kept id, the one with the smallest text hash is kept. All rows with a null id are kept.
    """
    doc_status = (
        find_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(expr("every(kept) AS kept"), expr("count(*) AS n_rows"))
    duplicate_lookup = LookupTable(
        doc_status.filter("NOT kept OR n_rows > 1"), ["doc_id"]
    )
    keyed_rows = docs.select("doc_id", struct("*").alias("row"))
    unique_rows = duplicate_lookup.join(keyed_rows, "left_anti")
    if (repeated_ids := duplicate_lookup.table.filter("kept")).isEmpty():
        return unique_rows.select("row.*")
    repeated_rows = LookupTable(repeated_ids, ["doc_id"]).join(keyed_rows, "left_semi")
    return unique_rows.union(
        repeated_rows.groupBy("doc_id").agg(expr("min_by(row, xxhash64(row.text))"))
    ).select("row.*")
