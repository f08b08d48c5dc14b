"""Corrections to the billing tables. Each takes a table and returns the full updated table.

Rows for which a rule's condition is null are left unchanged. The sub-balance rules are projections,
so any chain of them runs in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from carryover.operators.skew import skew_join
from carryover.rules import DEFAULT_RULES, MigrationRules


def update(df: DataFrame, condition: Column, **values: Column | int | str) -> DataFrame:
    """Set columns on rows that match `condition`. As in SQL `UPDATE`, expressions see old values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def normalise_no_expiry_dates(
    sub_balances: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the legacy "never expires" sentinel with billing's 0. Later dates are real expiries."""
    return update(sub_balances, col("valid_to") == rules.endless_valid_to, valid_to=0)


def tag_subtypes(
    sub_balances: DataFrame,
    rules: MigrationRules = DEFAULT_RULES,
    *,
    reset_others: bool = True,
) -> DataFrame:
    """Set `subtype` to 1 on the retired resource's rows, to identify them after the resource merge.

    Other rows are reset to 0, unless `reset_others` is False, which preserves the tags from earlier
    merges. Rows with a null group (`obj_id0`) are unchanged, and updated rows with a null in another
    key column get a null subtype.
    """
    is_retired = col("rec_id2") == rules.retired_resource
    should_update = isnotnull("obj_id0") & (is_retired | lit(reset_others))
    return update(
        sub_balances,
        should_update,
        subtype=when(isnotnull("rec_id"), is_retired.cast("bigint")),
    )


def fold_resource(
    sub_balances: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Merge the retired resource's sub-balances into the surviving resource, offsetting `rec_id`."""
    return update(
        sub_balances,
        col("rec_id2") == rules.retired_resource,
        rec_id=col("rec_id") + rules.sequence_offset,
        rec_id2=rules.surviving_resource,
    )


def correct_balances(
    sub_balances: DataFrame,
    rules: MigrationRules = DEFAULT_RULES,
    *,
    reset_subtypes: bool = True,
) -> DataFrame:
    """Normalise no-expiry dates, tag subtypes and then merge the retired resource."""
    normalised_df = normalise_no_expiry_dates(sub_balances, rules)
    return fold_resource(
        tag_subtypes(normalised_df, rules, reset_others=reset_subtypes), rules
    )


def negate_counters(
    sub_balances: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Negate the positive balances of usage counters."""
    balance = col("current_bal")
    is_positive_counter = (col("rec_id2") > rules.counters_above) & (balance > 0)
    return update(sub_balances, is_positive_counter, current_bal=-balance)


def fold_header_resource(
    headers: DataFrame, rules: MigrationRules = DEFAULT_RULES
) -> DataFrame:
    """Remap retired-resource headers to the surviving resource in groups lacking it; drop the rest."""
    is_retired = col("rec_id").eqNullSafe(rules.retired_resource)
    groups_with_survivor = (
        headers.filter(col("rec_id") == rules.surviving_resource)
        .select("obj_id0")
        .distinct()
    )
    retired_headers = headers.filter(is_retired).filter("obj_id0 IS NOT NULL")
    remapped_headers = skew_join(
        retired_headers, groups_with_survivor, ["obj_id0"], "anti"
    ).withColumn("rec_id", lit(rules.surviving_resource).cast("bigint"))
    return headers.filter(~is_retired).unionByName(remapped_headers)
