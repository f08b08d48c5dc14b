"""Lookups that map legacy keys and codes to balance groups and resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from carryover.functions.fields import as_integer
from carryover.model import BALANCE, Feed, Tables
from carryover.operators.bloom import prefilter_by_keys
from carryover.operators.frames import with_columns_computed_once, filter_by_feed
from carryover.operators.skew import broadcast_if_small
from carryover.runtime.scratch import materialize


def catalog(tables: Tables, kind: str) -> DataFrame:
    """Return the catalog's resources, deals or packages as `<kind>_id` and `<kind>_name`."""
    entries = tables["catalog_entries"].filter(col("kind") == kind)
    return entries.selectExpr(f"entry_id AS {kind}_id", f"entry_name AS {kind}_name")


def get_balance_group_ids(tables: Tables) -> DataFrame:
    """Return the IDs of the existing balance groups as `obj_id0`."""
    return tables["balance_groups"].selectExpr("poid_id0 AS obj_id0")


def get_keyed_owners(owners: DataFrame) -> DataFrame:
    """Return owners with an integer access code, parsed as `legacy_key`, and their `obj_id0`."""
    keyed_owners = with_columns_computed_once(
        owners, {"legacy_key": as_integer("access_code")}
    )
    return keyed_owners.filter("legacy_key IS NOT NULL").withColumnRenamed(
        "bal_grp_obj_id0", "obj_id0"
    )


def get_feed_owners(tables: Tables, feed: Feed) -> DataFrame:
    """Return the feed's owner key and `obj_id0` for each owner, even if its group is missing."""
    owners = get_keyed_owners(
        tables["balance_owners"].filter(col("kind") == feed.owner_kind)
    )
    return owners.selectExpr(f"legacy_key AS {feed.owner_key}", "obj_id0")


def get_owner_routes(tables: Tables, feed: Feed) -> DataFrame:
    """Return the feed's owners whose balance group exists.

    A key with multiple owners has multiple rows.
    """
    return get_feed_owners(tables, feed).join(
        get_balance_group_ids(tables), "obj_id0", "semi"
    )


def get_routes_for_records(records: DataFrame, tables: Tables, feed: Feed) -> DataFrame:
    """Return `get_owner_routes` prefiltered to the owners in `records`, with few false positives.

    This costs two scans but avoids shuffling the other owners and their groups. `records` should
    be cheap to read.
    """
    join_keys = [feed.owner_key]
    owners = materialize(
        prefilter_by_keys(
            get_feed_owners(tables, feed), records, join_keys, records.count()
        )
    )
    groups = prefilter_by_keys(
        get_balance_group_ids(tables), owners, ["obj_id0"], owners.count()
    )
    return owners.join(groups, "obj_id0", "semi")


def count_routes_per_key(tables: Tables, feed: Feed) -> DataFrame:
    """For each legacy key with an owner, count the owners whose group exists as `n_routes`."""
    groups = get_balance_group_ids(tables).withColumn("exists", lit(True))
    owners = get_feed_owners(tables, feed).join(groups, "obj_id0", "left")
    return owners.groupBy(feed.owner_key).agg(count("exists").alias("n_routes"))


def get_crosswalk(tables: Tables, feed: Feed) -> DataFrame:
    """Return the feed's crosswalk, with `legacy_id` renamed to the feed's code column."""
    mappings = filter_by_feed(tables["resource_map"], feed)
    return mappings.selectExpr(
        f"legacy_id AS {feed.code}", "brm_id", "rounding", "map_type"
    )


def get_usable_mappings(tables: Tables, feed: Feed) -> DataFrame:
    """Return the code, resource (`rec_id2`) and `rounding` of each mapping used in conversion.

    A balance mapping appears once per catalog row of its resource. An accumulator mapping is
    included if its `map_type` is `Master` or null. Duplicates are kept, so matching records fan out.
    """
    mappings = get_crosswalk(tables, feed)
    if feed is BALANCE:
        mappings = mappings.join(
            catalog(tables, "resource"), expr("brm_id = resource_id")
        )
    else:
        mappings = mappings.filter("coalesce(map_type, 'Master') = 'Master'")
    return mappings.selectExpr(feed.code, "brm_id AS rec_id2", "rounding")


def merge_resource_ids(staged_df: DataFrame, tables: Tables, feed: Feed) -> DataFrame:
    """Set `brm_res_id` where all mappings for a record's code agree, keeping every record.

    Adds an `outcome` column: `mapped`, `ambiguous` or `unmapped`.
    """
    resource = struct("brm_id")
    resource_by_code = (
        get_crosswalk(tables, feed)
        .groupBy(feed.code)
        .agg(
            F.min("brm_id").alias("brm_id"),
            when(F.min(resource) == F.max(resource), "mapped")
            .otherwise("ambiguous")
            .alias("outcome"),
        )
    )
    merged_df = staged_df.join(
        broadcast_if_small(resource_by_code), feed.code, "left"
    ).withColumns(
        {
            "brm_res_id": expr("if(outcome = 'mapped', brm_id, brm_res_id)"),
            "outcome": expr("coalesce(outcome, 'unmapped')"),
        }
    )
    return merged_df.select(*staged_df.columns, "outcome")
