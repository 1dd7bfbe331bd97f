"""Compare the skew-resistant primitives with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import median_low

import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from spokewise.functions.geo import BoundingBox
from spokewise.primitives import quantiles, runs
from spokewise.primitives.joins import lookup_join
from spokewise.primitives.sampling import stratified_sample
from tests.made_up import collect_row_counts, make_df, time_after_start, collect_sorted


def make_skewed_df(spark):
    """Create 9,000 rows in 30 partitions; a third have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id"))
    return spark.range(0, 9000, 1, 30).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_lookup_join_matches_plain_join(request, session, how):
    spark = request.getfixturevalue(session)
    lookup_rows = [(0, "a"), (0, "b"), (2, "c"), (None, "d"), (-1, "e")]
    df = make_skewed_df(spark)
    lookup = make_df(spark, lookup_rows, "key long, value string")
    expected = collect_row_counts(df.join(lookup, "key", how))
    for skewed in (True, False):
        assert (
            collect_row_counts(lookup_join(df, lookup, ["key"], how, skewed=skewed))
            == expected
        )


def test_lookup_join_spreads_hot_key_across_partitions_without_broadcast(
    shuffling_spark,
):
    lookup = shuffling_spark.range(9000).toDF("key")
    joined = lookup_join(make_skewed_df(shuffling_spark), lookup, ["key"])
    key_partition_counts = collect_row_counts(
        joined.select("key", spark_partition_id())
    )
    assert max(key_partition_counts.values()) <= 1000


def test_lookup_join_spreads_hot_key_from_single_input_partition(shuffling_spark):
    df = shuffling_spark.range(0, 8000, 1, 1).withColumn("key", lit(0).cast("long"))
    joined = lookup_join(df, shuffling_spark.range(9).toDF("key"), ["key"])
    assert max(collect_row_counts(joined.select(spark_partition_id())).values()) <= 2000


def test_lookup_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="Unsupported join type"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


def make_random_groups(generate_value) -> dict[int, list]:
    return {
        size: [generate_value() for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 10, 11, 500)
    }


def test_quantiles_from_histograms_are_exact(spark):
    rng = random.Random(1)
    groups = make_random_groups(lambda: rng.randrange(40))
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = [Fraction(1, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    histogram = quantiles.build_ranked_histogram(
        make_df(spark, rows, "key int, x int"), ["key"], "x"
    )
    actual = histogram.groupBy("key").agg(
        array(*(quantiles.quantile("x", q) for q in probabilities))
    )
    assert dict(actual.collect()) == {
        size: [sorted(values)[math.ceil(q * size) - 1] for q in probabilities]
        for size, values in groups.items()
    }


@pytest.mark.parametrize("bucket_width", [1e-9, 0.1, 1e9])
def test_bucketed_median_is_independent_of_bucket_width(spark, bucket_width):
    rng = random.Random(2)
    groups = make_random_groups(
        lambda: rng.choice([0.25, rng.gauss(0, 1), rng.gauss(0, 1)])
    )
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_df(spark, rows, "key int, x double")
    actual = quantiles.compute_bucketed_median(df, ["key"], "x", bucket_width)
    assert dict(actual.collect()) == {
        size: median_low(values) for size, values in groups.items()
    }


def test_incremental_span_merge_matches_single_batch(spark):
    rng = random.Random(3)
    offsets = [
        rng.randrange(0, 3000, 5) + rng.choice([0, 0, 0.001]) for _ in range(200)
    ]
    expected = []
    for offset in sorted(offsets):
        if not expected or round(offset - expected[-1][-1], 3) > 30:
            expected.append([])
        expected[-1].append(offset)

    def build_spans(batch: list[float]):
        rows = [(1, time_after_start(seconds=offset)) for offset in batch]
        return runs.aggregate_spans(
            make_df(spark, rows, "key int, started_at timestamp_ntz"), ["key"], 30
        )

    first_batch_spans = runs.merge_spans(build_spans(offsets[:100]), ["key"], 30)
    for spans in (
        build_spans(offsets),
        first_batch_spans.unionByName(build_spans(offsets[100:]).drop("slice")),
    ):
        assert collect_sorted(runs.merge_spans(spans, ["key"], 30)) == [
            (
                1,
                time_after_start(seconds=run[0]),
                time_after_start(seconds=run[-1]),
                len(run),
            )
            for run in expected
        ]


def make_random_positions(
    area: BoundingBox, count: int, spread: float, seed: int
) -> list[tuple]:
    """Generate (index, lat, lng) tuples in the area's north-west corner, with duplicate positions."""
    rng = random.Random(seed)
    positions = [
        (area.north - rng.random() * spread, area.west + rng.random() * spread)
        for _ in range(count)
    ]
    return [
        (index, *position) for index, position in enumerate(positions + positions[:5])
    ]


STRATUM_SIZES = {"one": 1, "full": 100, "just over": 101, None: 250, "large": 20_000}
POPULATION = [
    (name, value) for name, size in STRATUM_SIZES.items() for value in range(size)
]


def collect_sample(spark, rows: list[tuple], one_in_n: int = 100, **options) -> Counter:
    df = make_df(spark, rows, "kind string, value int")
    return collect_row_counts(stratified_sample(df, ["kind"], one_in_n, **options))


def test_stratified_sample_has_exact_sizes_and_is_independent_of_row_order_and_margin(
    spark,
):
    sample = collect_sample(spark, POPULATION)
    assert Counter(stratum for stratum, _ in sample.elements()) == {
        name: math.ceil(size / 100) for name, size in STRATUM_SIZES.items()
    }
    assert sample <= Counter(POPULATION)
    assert collect_sample(spark, POPULATION[::-1], margin=0.4) == sample
    assert collect_sample(spark, POPULATION, seed=1) != sample


def test_duplicate_rows_are_sampled_proportionally(spark):
    sample = collect_sample(
        spark, [("a", -1)] * 10_000 + [("a", value) for value in range(20_000)], 10
    )
    bucket_counts = defaultdict(int)
    for (_, value), count in sample.items():
        bucket_counts[value // 10_000] += count
    assert sum(bucket_counts.values()) == 3000
    assert all(abs(count - 1000) < 100 for count in bucket_counts.values())
