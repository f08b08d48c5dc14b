"""Schemas of the input tables. See the README for a description of each table."""

# Data type of balance amounts in the billing tables.
MONEY = "decimal(30,8)"

# Input tables that jobs rewrite, and the struct column that preserves their undeclared columns.
REWRITTEN_TABLES = {
    "balance_feed",
    "accumulator_feed",
    "balance_headers",
    "sub_balances",
    "credit_profiles",
}
OTHER_COLUMNS = "_other_columns"

_CREDIT_SETTINGS_SCHEMA = (
    f"credit_floor {MONEY}, credit_limit {MONEY}, "
    "credit_thresholds bigint, credit_thresholds_fixed string"
)

INPUT_SCHEMAS = {
    "file_lines": (
        "file_path string, line_no bigint, feed string, kind string, shard int, line_text string"
    ),
    "chunk_listing": "file_path string, feed string, kind string, shard int",
    "balance_feed": (
        "acctbalanceid bigint, applytime string, expiretime string, accountkey bigint, "
        "amount0 decimal(24,4), amount1 decimal(24,4), acctbalancetype bigint, homecbp bigint, "
        "interflagset bigint, brm_res_id bigint, shard int, staged_at timestamp_ntz"
    ),
    "accumulator_feed": (
        "subskey bigint, cumulateid bigint, applytime string, expiretime string, "
        "amount decimal(24,4), preamount decimal(24,4), interflagset bigint, homecpb bigint, "
        "brm_res_id bigint, shard int, staged_at timestamp_ntz"
    ),
    "promotion_feed": (
        "accountkey bigint, legacy_id bigint, applytime string, expiretime string, "
        "amount decimal(24,4)"
    ),
    "promotion_map": "legacy_id bigint, brm_id bigint",
    "balance_owners": "access_code string, kind string, bal_grp_obj_id0 bigint",
    "balance_groups": "poid_id0 bigint, account_obj_id0 bigint, poid_db bigint",
    "balance_headers": "obj_id0 bigint, rec_id bigint, credit_profile bigint",
    "sub_balances": (
        f"obj_id0 bigint, rec_id bigint, rec_id2 bigint, current_bal {MONEY}, "
        "valid_from bigint, valid_to bigint, subtype bigint"
    ),
    "purchases": "account_obj_id0 bigint, deal_obj_id0 bigint, status bigint",
    "resource_map": "legacy_id bigint, feed string, brm_id bigint, rounding int, map_type string",
    "catalog_entries": "entry_id bigint, kind string, entry_name string",
    "credit_limits": f"rec_id bigint, rec_id2 bigint, {_CREDIT_SETTINGS_SCHEMA}",
    "credit_profiles": f"rec_id bigint, obj_id0 bigint, {_CREDIT_SETTINGS_SCHEMA}",
}
