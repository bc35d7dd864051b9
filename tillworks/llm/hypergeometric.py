"""Hypergeometric sampling (without replacement) as Spark expressions.

Randomness comes only from hashing ``key``, so results are deterministic across reruns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.corpus import bound

# Truncate the tails at this distance from the mean; the remaining probability mass is below double precision.
REACH_IN_DEVIATIONS, LEAST_REACH = 9, 25


def hypergeometric(
    successes: Column, failures: Column, sample_size: Column, key: Column
) -> Column:
    """Sample the number of successes among ``sample_size`` items drawn from ``successes`` + ``failures`` items.

    Uses inverse transform sampling. Each outcome's unnormalized probability is computed from the previous one
    with the PMF recurrence.
    """
    success_rate = successes / greatest(successes + failures, lit(1))
    variance = (
        least(sample_size, successes + failures - sample_size)
        * success_rate
        * (1 - success_rate)
    )
    tail_cutoff = REACH_IN_DEVIATIONS * sqrt(variance) + LEAST_REACH
    lower_bound = greatest(
        lit(0), sample_size - failures, floor(sample_size * success_rate - tail_cutoff)
    )
    upper_bound = least(
        sample_size, successes, ceil(sample_size * success_rate + tail_cutoff)
    )

    def scan_cdf(target: Column) -> Column:
        def accumulate(acc: Column, outcome: Column) -> Column:
            ratio = (
                (successes - outcome)
                / (outcome + 1)
                * (sample_size - outcome)
                / (failures - sample_size + outcome + 1)
            )
            return struct(
                (acc["weight"] * ratio).alias("weight"),
                (acc["total"] + acc["weight"]).alias("total"),
                when(acc["total"] <= target, outcome)
                .otherwise(acc["outcome"])
                .alias("outcome"),
            )

        initial = struct(
            lit(1.0).alias("weight"),
            lit(0.0).alias("total"),
            lower_bound.alias("outcome"),
        )
        return aggregate(sequence(lower_bound, upper_bound), initial, accumulate)

    uniform = shiftrightunsigned(xxhash64(key), 11) / float(2**53)
    return bound(
        uniform * scan_cdf(lit(0.0))["total"],
        lambda target: scan_cdf(target)["outcome"],
    )


def multivariate_hypergeometric(
    counts: Column, num_categories: int, sample_size: Column, key: Column
) -> Column:
    """Sample per-category counts for ``sample_size`` items drawn without replacement.

    ``counts`` is an array with the population size of each category. The categories are bisected recursively, and
    a univariate draw splits the sample between the two halves at each level.
    """

    def sum_segment(segment: Column, width: Column) -> Column:
        # Index into the array, because Spark's ``slice`` would copy the whole array on each call.
        indices = sequence(segment * width, (segment + 1) * width - 1)
        zero = lit(0).cast("bigint")
        return aggregate(
            indices, zero, lambda acc, index: acc + coalesce(get(counts, index), zero)
        )

    def split_level(allocations: Column, width: Column) -> Column:
        def split_segment(allocation: Column, segment: Column) -> Column:
            half_sizes = array(
                sum_segment(2 * segment, width), sum_segment(2 * segment + 1, width)
            )
            left_draw = bound(
                half_sizes,
                lambda sizes: hypergeometric(
                    sizes[0], sizes[1], allocation, xxhash64(key, width, segment)
                ),
            )
            return bound(
                left_draw, lambda left_count: array(left_count, allocation - left_count)
            )

        return flatten(transform(allocations, split_segment))

    widths = [2**level for level in reversed(range((num_categories - 1).bit_length()))]
    allocations = aggregate(
        lit(widths).cast("array<int>"),
        array(sample_size).cast("array<bigint>"),
        split_level,
    )
    return F.slice(allocations, 1, num_categories)
