"""Business rules for a migration, defined in one place so that each site can override them."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

# Monetary balance types, which the legacy system stores in units of 1/10,000.
MONEY_TYPES = (
    2000,
    2200,
    2500,
    2501,
    2502,
    2503,
    2505,
    2509,
    2510,
    2511,
    2512,
    2513,
    2520,
)

# The monetary types plus the allowance types that some sites also store in units of 1/10,000.
WIDE_SCALED_TYPES = MONEY_TYPES + (
    5002,
    5003,
    5004,
    5005,
    5006,
    5007,
    5008,
    5050,
    5051,
    5052,
    5053,
    5054,
    5101,
    5102,
    5150,
    5151,
    5152,
    5155,
    5200,
    5201,
    5202,
    5204,
    6016,
    6057,
    6058,
    6059,
    6060,
    8180,
)

# Glob pattern for each file type, relative to the landing directory.
LANDING_PATTERNS = {
    "extract": "legacy{shard}/{feed}*.unl",
    "valid_extract": "legacy{shard}/valid/{feed}*.unl",
    "header_chunk": "out/{feed}/{{headers,bal_grp_bals}}{shard}_*.dat",
    "sub_chunk": "out/{feed}/{{sub_balances,bal_grp_sub_bals}}{shard}_*.dat",
}

# File name prefixes that the billing system's loader expects.
CHUNK_PREFIXES = {"header_chunk": "bal_grp_bals", "sub_chunk": "bal_grp_sub_bals"}


@dataclass(frozen=True)
class MigrationRules:
    """Configuration for the conversion, load and correction steps."""

    # Legacy system shard numbers, and the path patterns of the files they deliver.
    shards: tuple[int, ...] = (1, 2, 3, 4)
    landing_patterns: dict[str, str] = field(default_factory=LANDING_PATTERNS.copy)
    # File name prefixes for the exported load files.
    chunk_prefixes: dict[str, str] = field(default_factory=CHUNK_PREFIXES.copy)

    # Balance types whose amounts are divided by 10,000 during staging.
    scaled_types: tuple[int, ...] = MONEY_TYPES
    # Whether staging parses the literal `null` in an accumulator record as zero.
    null_token_is_zero: bool = False

    # Maximum lines per load file, and maximum rejected records per file.
    chunk_lines: int = 1_000_000
    balance_reject_budget: int = 2_000_000
    accumulator_reject_budget: int = 1_000_000

    # 1 January 2037, the legacy sentinel value for a balance that never expires.
    endless_valid_to: int = 2_114_380_800
    # The retired resource merges into the surviving one, with sequences offset to avoid collisions.
    retired_resource: int = 765
    surviving_resource: int = 764
    sequence_offset: int = 999
    # Resources above this id are usage counters, which billing stores as negative values.
    counters_above: int = 20_000_000

    # The configuration object that owns new credit profiles.
    profile_owner: int = 201
    # Default profile for headers without one, on resources whose id starts with the prefix.
    default_profile: int = 2
    default_profile_prefix: str = "1"
    # Profile override for one resource, applied regardless of package settings.
    forced_profile: int = 4
    forced_profile_resource: int = 764

    # Time of the cutover to the billing system, in epoch seconds (1 July 2024).
    cutover: int = 1_719_792_000

    @classmethod
    def from_json(cls, text: str) -> MigrationRules:
        """Build rules from a JSON object of field overrides."""
        overrides = json.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )

    def check_shards(self, shards: Iterable[int]) -> list[int]:
        """Return the distinct shards, sorted. Raise `ValueError` if empty or any is unknown."""
        requested = sorted(set(shards))
        if not requested or not set(requested) <= set(self.shards):
            raise ValueError(
                f"expected one or more of the shards {self.shards}, got {requested}"
            )
        return requested


DEFAULT_RULES = MigrationRules()
