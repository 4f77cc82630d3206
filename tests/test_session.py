"""Tests for shuffle partition sizing and the job thread pool."""

import pytest

from tallyhouse.session import (
    INITIAL_PARTITIONS_KEY,
    TASK_SIZE_KEYS,
    JobPool,
    bounded_tasks,
    configure_shuffle_partitions,
)

TERABYTE = 2**40


@pytest.mark.parametrize(
    ("input_bytes", "partitions"),
    [(0, None), (TERABYTE, "8192"), (100 * TERABYTE, "100000")],
)
def test_shuffle_partitions_scale_with_input_size(spark, input_bytes, partitions):
    session = spark.newSession()

    configure_shuffle_partitions(session, input_bytes)

    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == partitions


def test_small_input_does_not_pin_partition_count_for_later_large_input(spark):
    session = spark.newSession()

    configure_shuffle_partitions(session, 1000)
    configure_shuffle_partitions(session, TERABYTE)

    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "8192"


def test_explicit_partition_count_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(INITIAL_PARTITIONS_KEY, 77)

    configure_shuffle_partitions(session, TERABYTE)

    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "77"


def test_bounded_tasks_increases_partition_count_and_restores_config(spark):
    session = spark.newSession()
    config_keys = (*TASK_SIZE_KEYS, INITIAL_PARTITIONS_KEY)
    session.conf.set(TASK_SIZE_KEYS[0], "1k")

    with pytest.raises(InterruptedError), bounded_tasks(session, 2**30, 2**20):
        assert [session.conf.get(key) for key in config_keys] == [
            "1024",
            "1048576",
            "4096",
        ]
        raise InterruptedError

    assert [session.conf.get(key, None) for key in config_keys] == ["1k", None, None]


def test_pool_threads_inherit_isolated_copy_of_local_properties(spark):
    sc = spark.sparkContext

    def swap_owner(owner):
        previous_owner = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", owner)
        return previous_owner

    swap_owner("caller")
    with JobPool(spark, threads=1) as pool:
        assert list(pool.map(swap_owner, ["first", "second"])) == ["caller", "caller"]
    assert swap_owner(None) == "caller"
