"""Registry of all jobs by name, ordered by migration phase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from carryover.estimates import amounts, mappings, segments, sketches
from carryover.plans import (
    housekeeping,
    incremental,
    intake,
    load,
    migrate,
    namespaces,
    prepare,
    profiles,
    publish,
    recovery,
    repairs,
    staging,
)
from carryover.reports import (
    assumptions,
    coverage,
    deliveries,
    history,
    integrity,
    packages,
    previews,
    reconciliation,
    spot_checks,
    validity,
    waves,
)
from carryover.streaming import chunks, feeds

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Inspect the deliveries": (
        intake.ingest_landing_files,
        assumptions.check_input_assumptions,
        intake.extract_intake_report,
        intake.quarantine_extract_rejects,
        intake.recover_null_token_records,
        deliveries.diff_extract_copies,
        deliveries.extract_delta,
        deliveries.delivery_volume_check,
        deliveries.profile_feed_columns,
        history.latest_balance_versions,
        history.balance_version_history,
        history.accumulator_cycle_breaks,
        sketches.approx_distinct_owners,
        sketches.heavy_feed_owners,
        amounts.flag_amount_outliers,
        amounts.impute_accumulator_amounts,
    ),
    "Plan the migration": (
        coverage.feed_drop_funnel,
        coverage.unmapped_legacy_codes,
        coverage.orphan_legacy_keys,
        coverage.ambiguous_access_codes,
        mappings.suggest_code_mappings,
        mappings.suggest_promotion_mappings,
        mappings.evaluate_code_suggestions,
        previews.forecast_sequence_clashes,
        previews.valueless_balances,
        previews.missed_endless_expiries,
        previews.fold_collisions,
        previews.correction_change_log,
        packages.active_group_deals,
        packages.best_credit_profiles,
        packages.unmatched_package_limits,
        waves.migration_units,
        waves.plan_cutover_waves,
        segments.segment_subscribers,
    ),
    "Stage and prepare": (
        staging.stage_balance_extract,
        staging.stage_accumulator_extract,
        staging.refresh_staging_shard,
        staging.enrich_resource_ids,
        staging.scale_amounts_wide,
        prepare.prepare_balances,
        prepare.prepare_accumulators,
        prepare.prepare_headers,
        prepare.hand_off_load_files,
        prepare.prepare_from_enriched,
    ),
    "Load": (
        sketches.screen_loaded_keys,
        load.load_report,
        load.quarantine_chunk_rejects,
        load.load_balances,
        load.load_accumulators,
        migrate.migrate_all_shards,
        migrate.migrate_through_chunks,
        namespaces.migrate_between_namespaces,
        incremental.upsert_sub_balances,
        incremental.append_with_continued_numbers,
        prepare.export_sub_balance_chunks,
        publish.publish_to_billing_database,
    ),
    "Recover": (
        recovery.load_shard_by_shard,
        recovery.resume_accumulator_load,
        recovery.replay_balance_load,
        recovery.load_mended_rejects,
        recovery.load_revertibly,
        recovery.back_out_shard,
        housekeeping.release_history,
        housekeeping.restore_release,
        housekeeping.list_folders,
    ),
    "Repair": (
        repairs.correct_sub_balances,
        repairs.fold_headers,
        repairs.negate_counter_balances,
        repairs.renumber_sub_balances,
        repairs.backfill_missing_headers,
        profiles.insert_missing_profiles,
        profiles.repair_credit_profiles,
        profiles.consolidate_credit_profiles,
    ),
    "Prove the result": (
        integrity.check_target_integrity,
        reconciliation.conversion_control_totals,
        reconciliation.reconcile_source_to_target,
        reconciliation.load_roll_forward,
        validity.balances_at_cutover,
        validity.credit_limit_breaches,
        validity.daily_outstanding_balance,
        validity.merge_validity_spans,
        spot_checks.top_accounts_by_resource,
        spot_checks.monetary_unit_sample,
        sketches.approx_balance_quantiles,
    ),
    "Follow arriving deliveries": (
        feeds.stream_prepare_balances,
        feeds.stream_new_headers,
        feeds.stream_latest_accumulators,
        feeds.stream_daily_feed_totals,
        chunks.stream_load_chunks,
        chunks.stream_unpaired_chunk_rows,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
