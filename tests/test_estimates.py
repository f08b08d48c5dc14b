"""Tests that check the error bounds of sketches, models and cutover plans against brute-force results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from carryover import crosscheck
from carryover.estimates import sketches
from carryover.estimates.mappings import (
    evaluate_code_suggestions,
    suggest_code_mappings,
    suggest_promotion_mappings,
)
from carryover.estimates.segments import segment_subscribers
from carryover.reports.waves import plan_cutover_waves
from carryover.sources.warehouse import Warehouse
from tests.support import to_multiset, run_sql, write_tables

STAGED_AT = datetime(2024, 1, 2)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql, **statement_names):
    subqueries = {
        alias: f"({crosscheck.render_statement(name)})"
        for alias, name in statement_names.items()
    }
    return run_sql(data_dir, sql.format(**subqueries))[1]


def test_approx_distinct_owners_are_within_five_percent(spark, data_dir):
    sql = """SELECT feed, shard, count(*), count(DISTINCT legacy_key)
             FROM {r} GROUP BY feed, ROLLUP (shard)"""
    exact_counts = {row[:3]: row[3] for row in query(data_dir, sql, r="staged_records")}
    rows = sketches.approx_distinct_owners(spark, data_dir).collect()
    assert {row[:3]: row[3] for row in rows} == pytest.approx(exact_counts, rel=0.05)


def test_all_heavy_hitters_are_reported_within_count_tolerance(spark, data_dir):
    sql = """SELECT feed, legacy_key, count(*), sum(count(*)) OVER (PARTITION BY feed)
             FROM {r} WHERE legacy_key IS NOT NULL GROUP BY feed, legacy_key"""
    reported = {
        row[:2]: row[2] for row in sketches.heavy_feed_owners(spark, data_dir).collect()
    }
    for feed, key, count, total in query(data_dir, sql, r="staged_records"):
        if (feed, key) in reported:
            assert count >= 0.0025 * total
            assert abs(reported.pop((feed, key)) - count) <= 0.001 * total + 1
        else:
            assert count < 0.005 * total
    assert not reported


def assert_quantiles_within_tolerance(spark, data_dir):
    sql = """SELECT rec_id2, list(current_bal ORDER BY current_bal) FROM sub_balances
             WHERE rec_id2 IS NOT NULL AND current_bal IS NOT NULL GROUP BY rec_id2"""
    values = dict(query(data_dir, sql))
    rows = sketches.approx_balance_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (r, p) for r in values for p in sketches.PERCENTILES
    )
    for resource, percentile, count, amount in rows:
        rank = percentile * count / 100
        tolerance = 0.001 * count + 1
        assert count == len(values[resource]) and amount in values[resource]
        assert bisect_left(values[resource], amount) <= rank + tolerance
        assert bisect_right(values[resource], amount) >= rank - tolerance


def test_quantiles_are_within_rank_error(spark, data_dir):
    assert_quantiles_within_tolerance(spark, data_dir)


def test_quantiles_distinguish_amounts_beyond_double_precision(spark, tmp_path):
    rows = [
        (1, 1, resource, Decimal(f"{integer_part}.{i:08}"), None, None, 0)
        for resource, integer_part in ((1, 10**20), (2, 9_999_999))
        for i in range(3_000)
    ]
    assert_quantiles_within_tolerance(spark, write_tables(tmp_path, sub_balances=rows))


def test_key_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, store_dir
):
    loaded_keys = query(data_dir, "SELECT obj_id0, rec_id2, rec_id FROM sub_balances")
    incoming_keys = set(
        query(data_dir, "SELECT obj_id0, rec_id2, rec_id FROM {l}", l="sub_lines")
    )
    rows = sketches.screen_loaded_keys(spark, data_dir, store_dir).collect()
    flagged_keys = {row[:3] for row in rows if row.maybe_loaded}
    new_keys = incoming_keys - set(loaded_keys)

    assert to_multiset(row[:3] for row in rows) == to_multiset(incoming_keys)
    assert None not in {row.maybe_loaded for row in rows}
    assert (
        incoming_keys - new_keys <= flagged_keys
        and len(flagged_keys & new_keys) <= 0.01 * len(new_keys) + 5
    )
    n_blocks = Warehouse(spark, data_dir, store_dir)[
        sketches.LOADED_KEY_FILTER_TABLE
    ].count()
    assert n_blocks * 32 < 2 * len(loaded_keys)


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    sql = """SELECT subskey, count(DISTINCT cumulateid),
                    avg(ln(1 + abs(amount))), max(ln(1 + abs(amount)))
             FROM accumulator_feed WHERE subskey + cumulateid + amount IS NOT NULL
             GROUP BY subskey ORDER BY subskey"""
    rows = np.array(sorted(segment_subscribers(spark, sample_dir).collect()))
    np.testing.assert_allclose(rows[:, :4], query(sample_dir, sql), rtol=1e-12)

    points = rows[:, 1:4]
    segments = rows[:, 4].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2


@pytest.mark.parametrize("rare_amounts", [[], [1, 2], [1, 2, 3, 10**15]])
def test_few_distinct_points_each_get_their_own_segment(spark, tmp_path, rare_amounts):
    amounts = enumerate([0] * 300 + rare_amounts)
    rows = [
        (key, 1, None, None, amount, 0, 0, 1, None, 1, STAGED_AT)
        for key, amount in amounts
    ]
    segmented_df = segment_subscribers(
        spark, write_tables(tmp_path, accumulator_feed=rows)
    )
    pairs = set(to_multiset(segmented_df.select("log_max", "segment")))
    assert len(pairs) == len({segment for _, segment in pairs}) == 1 + len(rare_amounts)


def assert_waves_are_balanced(spark, data_dir):
    sql = """SELECT unit_id,
                    sum(1 + (SELECT count(*) FROM sub_balances s WHERE s.obj_id0 = u.obj_id0))
             FROM {u} u GROUP BY unit_id"""
    rows = plan_cutover_waves(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query(data_dir, sql, u="migration_units")
    )
    waves = [[row.weight for row in rows if row.wave == wave] for wave in (1, 2, 3, 4)]
    assert sum(map(len, waves)) == len(rows)
    loads = list(map(sum, waves))
    heaviest_wave = max(waves, key=sum)
    assert max(loads) - min(loads) <= max(sum(loads) / 100, min(heaviest_wave))


def test_waves_are_balanced(spark, data_dir):
    assert_waves_are_balanced(spark, data_dir)


@pytest.mark.parametrize(
    "weights",
    [[9], [3_000, *[2] * 2_000], [900, 800, 700, 600, 500, *[1] * 900], [7] * 401],
)
def test_waves_are_balanced_across_weight_distributions(spark, tmp_path, weights):
    groups = [(group, None, 1) for group in range(len(weights))]
    sub_balances = [
        (g, 1, 1, 0, 0, 0, 0)
        for g, weight in enumerate(weights)
        for _ in range(weight - 1)
    ]
    assert_waves_are_balanced(
        spark, write_tables(tmp_path, balance_groups=groups, sub_balances=sub_balances)
    )


def test_held_out_mappings_are_recovered(spark, tmp_path):
    rng = random.Random(5)
    start = datetime(2024, 1, 1)
    resource_profiles = {10: (2.0, 7), 20: (2.0, 365), 30: (3.0, 7), 40: (5.0, 30)}
    ground_truth = {
        resource + i: resource for resource in resource_profiles for i in range(4)
    }

    def make_record(code):
        mean_log_amount, validity_days = resource_profiles[ground_truth[code]]
        end = start + timedelta(days=validity_days * rng.choice([1, 1, 2]))
        amount = round(10 ** rng.gauss(mean_log_amount, 0.5))
        owner = rng.randrange(300)
        return (1, str(start), str(end), owner, amount, 0, code, 1, 0, 0, 1, STAGED_AT)

    data_dir = write_tables(
        tmp_path,
        balance_feed=[make_record(code) for code in ground_truth for _ in range(80)],
        resource_map=[
            (c, "balance", r, 0, None)
            for c, r in ground_truth.items()
            if c not in resource_profiles
        ],
    )
    suggestions_df = suggest_code_mappings(spark, data_dir).select(
        "legacy_id", "suggested_resource"
    )
    assert to_multiset(suggestions_df) == to_multiset(
        (code, code) for code in resource_profiles
    )
    assert to_multiset(
        evaluate_code_suggestions(spark, data_dir).select("is_right")
    ) == {(True,): 12}


def test_every_unmapped_code_gets_one_suggestion(spark, data_dir):
    unmapped = query(
        data_dir, "SELECT feed, legacy_id FROM {u}", u="unmapped_legacy_codes"
    )
    rows = suggest_code_mappings(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(unmapped)
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_held_out_monetary_codes_are_classified_as_monetary(spark, sample_dir):
    monetary_ids = {764, 765, 840}
    sql = "SELECT legacy_id, brm_id FROM resource_map WHERE feed = 'balance'"
    ground_truth = dict(query(sample_dir, sql))
    rows = (
        evaluate_code_suggestions(spark, sample_dir)
        .filter("feed = 'balance'")
        .collect()
    )
    n_correct = sum(
        (ground_truth[r.legacy_id] in monetary_ids)
        == (r.suggested_resource in monetary_ids)
        for r in rows
    )
    assert n_correct >= 0.9 * len(rows) > 0


@pytest.mark.parametrize("promotions", [False, True])
def test_confidence_tracks_held_out_accuracy(spark, large_sample_dir, promotions):
    rows = evaluate_code_suggestions(
        spark, large_sample_dir, promotions=promotions
    ).collect()
    for is_confident in {row.confidence > 0.5 for row in rows}:
        bucket = [row for row in rows if (row.confidence > 0.5) == is_confident]
        assert abs(
            sum(row.confidence - row.is_right for row in bucket)
        ) <= 1 + 0.05 * len(bucket)
    if promotions:
        assert sum(row.is_right for row in rows) > 2 * sum(
            row.baseline_is_right for row in rows
        )


def test_every_unmapped_promotion_gets_one_suggestion(spark, sample_dir):
    sql = """SELECT legacy_id FROM promotion_feed WHERE legacy_id IS NOT NULL
             EXCEPT SELECT legacy_id FROM promotion_map WHERE brm_id IS NOT NULL"""
    suggestions_df = suggest_promotion_mappings(spark, sample_dir).select("legacy_id")
    assert to_multiset(suggestions_df) == to_multiset(query(sample_dir, sql))
