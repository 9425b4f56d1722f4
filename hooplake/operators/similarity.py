"""Exact edit-distance similarity joins that avoid comparing all pairs."""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hooplake.operators.joins import lookup_join
from hooplake.operators.skew import get_shuffle_partitions
from hooplake.scratch import materialize

# Above this many candidates per signature, refining the signature is cheaper than comparing against each candidate.
MAX_BUCKET = 500

_NUM_SEGMENTS = 8
# The length changes that up to two edits can cause in a pair of segments.
_LENGTH_DELTAS = [
    (a, b) for a in range(-2, 3) for b in range(-2, 3) if abs(a) + abs(b) <= 2
]
_DIGEST_LENGTH = 64


def _explode_pairs(names: tuple[str, str], values: list[tuple[int, int]]) -> Column:
    """Explode each row into one row per pair in `values`."""
    pairs = ", ".join(f"struct({first}, {second})" for first, second in values)
    return F.inline(F.expr(f"array({pairs})")).alias(*names)


def _repartition_distinct(df: DataFrame) -> DataFrame:
    """The different rows, over all partitions however few they are, since each is about to become many."""
    return df.distinct().repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*df.columns)
    )


def _refine_signatures(
    df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """For each pair of segments in the `rest` column, hash the remaining segments into `signature`.

    The pair, assumed to have changed length by each of `length_deltas`, becomes the new `rest`.
    """
    rest = F.col("rest")
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_growth")
    length = F.col("original_length")
    total_delta = first_delta + F.col("second_growth")

    def offset(segment: Column) -> Column:
        return (segment * length / _NUM_SEGMENTS).cast("int")

    bounds = [
        offset(first),
        offset(first + 1) + first_delta,
        offset(second) + first_delta,
        offset(second + 1) + total_delta,
    ]
    first_segment, middle, second_segment = (
        F.substr(rest, start + 1, end - start) for start, end in pairwise(bounds)
    )
    prefix = F.left(rest, bounds[0])
    suffix = F.substr(rest, bounds[-1] + 1)
    signature = F.xxhash64("signature", length, first, second, prefix, middle, suffix)
    return (
        _repartition_distinct(df)
        .select("*", _explode_pairs(("first_growth", "second_growth"), length_deltas))
        .withColumn("original_length", F.length(rest).cast("bigint") - total_delta)
        .select(
            "*",
            _explode_pairs(
                ("first", "second"), list(combinations(range(_NUM_SEGMENTS), 2))
            ),
        )
        .select(
            "text",
            F.concat(first_segment, second_segment).alias("rest"),
            signature.alias("signature"),
        )
    )


def _join_on_signatures(probes: DataFrame, index: DataFrame) -> Iterator[DataFrame]:
    """Yield candidate pairs that share a signature, refining oversized buckets until at most two characters remain."""
    while True:
        probes, index = _refine_signatures(probes, _LENGTH_DELTAS), _refine_signatures(
            index, [(0, 0)]
        )
        bucket_sizes = index.where(F.length("rest") > 2).groupBy("signature").count()
        skewed_keys = materialize(
            bucket_sizes.where(F.col("count") > MAX_BUCKET).drop("count")
        )
        has_skew = not skewed_keys.isEmpty()
        small_buckets = (
            lookup_join(index, skewed_keys, "signature", "anti") if has_skew else index
        )
        # Force a sort-merge join: Spark's size estimates ignore the explode, so it could wrongly choose a broadcast.
        yield probes.alias("a").join(
            small_buckets.alias("b").hint("merge"), "signature"
        ).select("a.text", "b.text")
        if not has_skew:
            return
        probes, index = (
            materialize(lookup_join(side, skewed_keys, "signature", "semi"))
            for side in (probes, index)
        )


def edit_distance_join(
    queries: DataFrame, query: str, candidates: DataFrame, candidate: str
) -> DataFrame:
    """Return all pairs of `query` and `candidate` values with a Levenshtein `distance` of at most 2.

    Each candidate is split into eight segments. Two edits affect at most two of them, so the other six appear
    unchanged in the query, offset by the length change of the edited segments. Joining on those six segments
    has no false negatives, and compares only strings that already agree on about three quarters of their length.
    """
    probes, index = (
        df.select(
            F.col(column).alias("text"),
            F.col(column).alias("rest"),
            F.lit(0).alias("signature"),
        )
        for df, column in [(queries, query), (candidates, candidate)]
    )
    pairs = (
        matches.toDF(query, candidate) for matches in _join_on_signatures(probes, index)
    )
    scored_pairs = reduce(DataFrame.union, pairs).withColumn(
        "distance", F.levenshtein(query, candidate, 2)
    )
    return scored_pairs.where(F.col("distance") >= 0).distinct()


def short_key(text: Column) -> Column:
    """Return a compact shuffle key: `text` if it is shorter than its SHA-256 hex digest, otherwise the digest."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def build_one_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Build edges (`a`, `b`) between `short_key`s with the same connected components as the full one-edit graph.

    Two strings are one edit apart if and only if they share a pattern with one wildcard, which either replaces a
    character or is inserted. All strings matching a pattern are one edit from each other, so linking each to
    the minimum key is enough. A pattern matches at most one string per character of the alphabet.
    """
    text, slot = F.col(column), F.col("slot")
    position = F.shiftright(slot, 1)
    remainder = F.overlay(text, F.lit(""), position + 1, slot - 2 * position)
    patterns = (
        _repartition_distinct(df.select(column))
        .withColumn("a", short_key(text))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), 2 * F.length(text))))
        .select(
            "a", position.alias("position"), short_key(remainder).alias("remainder")
        )
    )
    min_key = F.min("a").over(
        Window.partitionBy(F.xxhash64("position", "remainder"), "position", "remainder")
    )
    return patterns.select("a", min_key.alias("b")).where("a != b").distinct()
