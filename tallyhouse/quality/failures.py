"""Count check failures and flag failing rows.

Values are aggregated before any comparison, and parent keys go through the same aggregation as
the child values. Counting failures therefore needs no join and is unaffected by key skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    lit,
    shiftright,
    unhex,
    when,
)
from pyspark.sql.types import LongType

from tallyhouse.operators.joins import join_dimension
from tallyhouse.quality.checks import (
    ANY_VALUE,
    Check,
    Relationships,
    RowCheck,
    Unique,
    ValueCheck,
)
from tallyhouse.sources.feeds import COPY_COUNT_COLUMN
from tallyhouse.storage.scratch import materialize

# Returns the DataFrame for a source or model name.
TableReader = Callable[[str], DataFrame]
# (table name, check) pairs. Within a query, each check is identified by its index.
CheckSuite = Sequence[tuple[str, Check]]

# Maximum input size for a key-counting task: roughly one million keys.
CHECK_TASK_BYTES = 8 * 2**20


def count_failures(
    checks: Mapping[str, Sequence[Check]], read_table: TableReader, checked_at: datetime
) -> DataFrame:
    """Run the checks for multiple tables in a single query and return one row per check."""
    suite = [
        (table, check)
        for table, table_checks in checks.items()
        for check in table_checks
    ]
    check_index = col("number")
    failure_count = F.sum("failures")
    return (
        _count_failures_by_value(suite, read_table, checked_at)
        .groupBy(check_index)
        .agg(
            lit([table for table, _ in suite])[check_index].alias("table_name"),
            lit([check.column for _, check in suite])[check_index].alias("column_name"),
            lit([check.name for _, check in suite])[check_index].alias("check_name"),
            failure_count.alias("failures"),
            (failure_count == 0).alias("passed"),
        )
        .drop("number")
    )


def passes_bitmap_unique_check(df: DataFrame, check: Check) -> bool:
    """Return whether ``check`` is a ``Unique`` check on a bigint column with no duplicates.

    Each bucket of 64 consecutive values gets a bitmap, whose set-bit count equals its row count
    only if all values are distinct. For dense IDs, this shuffles far fewer rows than grouping by ID.
    """
    if (
        not isinstance(check, Unique)
        or df.select(check.column).schema[0].dataType != LongType()
    ):
        return False
    value = col(check.column)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    duplicate_count = F.sum(_row_weight(df)) - bit_count(bit_or(bit_mask))
    buckets = df.filter(value.isNotNull()).groupBy(shiftright(value, 6))
    return (
        buckets.agg(duplicate_count.alias("repeats")).filter("repeats > 0").count() == 0
    )


def flag_failed_rows(
    table: str, checks: Sequence[Check], read_table: TableReader, checked_at: datetime
) -> DataFrame:
    """Return the table with a ``failed_checks`` column listing the checks each row fails.

    Recency is a table-level check and does not flag any rows.
    """
    df = flagged_df = read_table(table)
    labels = [
        when(check.offends(), check.label)
        for check in checks
        if isinstance(check, RowCheck)
    ]
    suite = [(table, check) for check in checks if isinstance(check, ValueCheck)]
    if suite:
        # Materialize the failing values so their size is known: a small set joins without a shuffle.
        failures_df = materialize(
            _count_failures_by_value(suite, read_table, checked_at).filter(
                "failures > 0"
            )
        )
        for check_index, (_, check) in enumerate(suite):
            label_column = f"_label_{check_index}"
            failing_values = failures_df.filter(col("number") == check_index).select(
                col("value").alias("_value"), lit(check.label).alias(label_column)
            )
            keyed_df = flagged_df.withColumn(
                "_value", _encode_compact(check.counted_value(checked_at))
            )
            flagged_df = join_dimension(keyed_df, failing_values, "_value")
            labels.append(col(label_column))
    failed_checks = array_compact(array(*labels).cast("array<string>"))
    return flagged_df.select(*df.columns, failed_checks.alias("failed_checks"))


def _count_failures_by_value(
    suite: CheckSuite, read_table: TableReader, checked_at: datetime
) -> DataFrame:
    """Return ``failures`` per check index (``number``) and grouping key (``value``)."""
    values_by_table: dict[str, list[Column]] = defaultdict(list)
    indices_by_type: dict[type[Check], list[int]] = defaultdict(list)
    count_dfs = []
    for check_index, (table, check) in enumerate(suite):
        values_by_table[table].append(
            check.counted_value(checked_at).alias(str(check_index))
        )
        indices_by_type[type(check)].append(check_index)
        if isinstance(check, Relationships):
            key = col(check.parent_column).cast("string")
            count_dfs.append(
                _select_value_counts(
                    read_table(check.parent), lit(check_index), key, in_parent=True
                )
            )
    count_dfs += [
        _explode_check_values(read_table(table), values)
        for table, values in values_by_table.items()
    ]

    # Add a zero-count row per check so that checks matching no rows still get a result.
    indices_df = count_dfs[0].sparkSession.range(len(suite), numPartitions=1)
    count_dfs.append(_select_value_counts(indices_df, col("id"), lit(ANY_VALUE)))

    failure_exprs = [
        when(
            col("number").isin(indices),
            check_type.failures(F.sum("rows"), bool_or("in_parent")),
        )
        for check_type, indices in indices_by_type.items()
    ]
    by_value = reduce(DataFrame.union, count_dfs).groupBy("number", "value")
    return by_value.agg(coalesce(*failure_exprs).alias("failures"))


def _explode_check_values(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot to one weighted record per input row and check, dropping null grouping keys."""
    wide_df = df.select(_row_weight(df).alias("weight"), *values)
    # Drop all-null rows first so Spark can push the filter into the scan if there are only key checks.
    filtered_df = wide_df.dropna(how="all", subset=wide_df.columns[1:])
    long_df = filtered_df.unpivot("weight", None, "number", "value").dropna(
        subset="value"
    )
    return _select_value_counts(long_df, col("number"), col("value"), col("weight"))


def _row_weight(df: DataFrame) -> Column:
    """Return the number of copies a source row represents, or 1 if there is no copy count."""
    return col(COPY_COUNT_COLUMN) if COPY_COUNT_COLUMN in df.columns else lit(1)


def _encode_compact(text: Column) -> Column:
    """Encode strings as binary without collisions, halving the size of IDs and hashed keys."""
    packed_hex = unhex(concat(lit("1"), text))
    raw_bytes = concat(lit(b"\0"), text.cast("binary"))
    return when(text.rlike(r"\A[0-9a-f]*\z"), packed_hex).otherwise(raw_bytes)


def _select_value_counts(
    df: DataFrame,
    check_index: Column,
    value: Column,
    row_count: Column | int = 0,
    in_parent: bool = False,
) -> DataFrame:
    return df.select(
        check_index.cast("int").alias("number"),
        _encode_compact(value).alias("value"),
        lit(row_count).alias("rows"),
        lit(in_parent).alias("in_parent"),
    )
