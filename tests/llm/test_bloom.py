import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbwatch.llm.bloom import BloomFilter

NON_MEMBER_HASHES = np.random.default_rng(4).integers(-(2**63), 2**63, 200_000)


def make_hashes_df(spark, count):
    return spark.range(count).select(F.xxhash64("id"))


@pytest.mark.parametrize(
    ("max_bytes", "passing"), [(10**6, 0.003), (20_000, 0.05), (0, 1)]
)
def test_no_false_negatives_and_false_positive_rate_depends_on_size(
    spark, max_bytes, passing
):
    members = make_hashes_df(spark, 20_000).toArrow()[0].to_numpy()
    bloom_filter = BloomFilter(make_hashes_df(spark, 20_000), 20_000, max_bytes)
    assert bloom_filter.possible_members(members).tolist() == members.tolist()
    assert (
        passing / 5
        < len(bloom_filter.possible_members(NON_MEMBER_HASHES)) / len(NON_MEMBER_HASHES)
        <= passing
    )


def test_empty_filter_rejects_all_hashes(spark):
    empty = BloomFilter(make_hashes_df(spark, 0), 0, 1000)
    assert (
        len(empty.possible_members(NON_MEMBER_HASHES))
        == len(empty.possible_members(NON_MEMBER_HASHES[:0]))
        == 0
    )
