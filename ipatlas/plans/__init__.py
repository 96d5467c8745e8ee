"""Batch jobs, grouped by topic.

Each job takes a SparkSession and the directory of the Parquet tables, and returns a DataFrame. Jobs that write
output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from ipatlas.plans.address_space.overlaps import overlapping_blocks, shadowed_blocks
from ipatlas.plans.files.archives import (
    audit_archives,
    localize_place_names,
    read_archive_lines,
)
from ipatlas.plans.files.landed import (
    infer_landed_types,
    land_block_snapshots,
    read_landed_history,
    read_snapshot_formats,
)
from ipatlas.plans.history.differences import approx_move_distances, block_changes
from ipatlas.plans.history.merging import block_history, merge_places
from ipatlas.plans.lookups.explaining import (
    changed_answers,
    matching_blocks,
    stale_answer_rates,
)
from ipatlas.plans.lookups.ipv6 import locate_ipv6_requests
from ipatlas.plans.lookups.locating import (
    export_masked_traffic,
    locate_as_of,
    locate_longest_prefix,
    locate_requests,
    locate_with_coordinates,
    locate_with_country_fallback,
)
from ipatlas.plans.lookups.parsing import (
    filter_in_networks,
    invalid_input_kinds,
    parse_addresses,
    parse_networks,
)
from ipatlas.plans.maps.blocks import (
    country_median_points,
    metro_areas,
    nearest_named_city,
)
from ipatlas.plans.maps.traffic import hotspot_catchment, server_sites, traffic_grid
from ipatlas.plans.models.block_country import predict_block_country
from ipatlas.plans.models.block_moves import predict_block_moves
from ipatlas.plans.models.forecast import forecast_country_traffic
from ipatlas.plans.models.unusual_networks import detect_unusual_networks
from ipatlas.plans.quality.checks import (
    misplaced_blocks,
    release_gate,
    validate_blocks,
    validate_places,
)
from ipatlas.plans.quality.reconciling import reconcile_served_tables
from ipatlas.plans.serving.rollback import publish_and_roll_back
from ipatlas.plans.traffic.by_network import (
    block_usage,
    heavy_prefixes,
    unmatched_networks,
)
from ipatlas.plans.traffic.by_place import (
    local_hour_profile,
    sample_requests_by_country,
    top_cities_per_country,
    traffic_by_registration,
    traffic_rollup,
)
from ipatlas.plans.traffic.by_time import lookup_quality_daily, traffic_spikes
from ipatlas.plans.traffic.retention import expire_request_log
from ipatlas.plans.traffic.sketches import (
    approx_distinct_addresses,
    approx_heavy_networks,
)
from ipatlas.plans.visitors.jobs import (
    impossible_travel,
    linked_visitors,
    visitor_home_country,
)

__all__ = [
    "approx_distinct_addresses",
    "approx_heavy_networks",
    "approx_move_distances",
    "audit_archives",
    "block_changes",
    "block_history",
    "block_usage",
    "changed_answers",
    "country_median_points",
    "detect_unusual_networks",
    "expire_request_log",
    "export_masked_traffic",
    "filter_in_networks",
    "forecast_country_traffic",
    "heavy_prefixes",
    "hotspot_catchment",
    "impossible_travel",
    "infer_landed_types",
    "invalid_input_kinds",
    "land_block_snapshots",
    "linked_visitors",
    "local_hour_profile",
    "localize_place_names",
    "locate_as_of",
    "locate_ipv6_requests",
    "locate_longest_prefix",
    "locate_requests",
    "locate_with_coordinates",
    "locate_with_country_fallback",
    "lookup_quality_daily",
    "matching_blocks",
    "merge_places",
    "metro_areas",
    "misplaced_blocks",
    "nearest_named_city",
    "overlapping_blocks",
    "parse_addresses",
    "parse_networks",
    "predict_block_country",
    "predict_block_moves",
    "publish_and_roll_back",
    "read_archive_lines",
    "read_landed_history",
    "read_snapshot_formats",
    "reconcile_served_tables",
    "release_gate",
    "sample_requests_by_country",
    "server_sites",
    "shadowed_blocks",
    "stale_answer_rates",
    "top_cities_per_country",
    "traffic_by_registration",
    "traffic_grid",
    "traffic_rollup",
    "traffic_spikes",
    "unmatched_networks",
    "validate_blocks",
    "validate_places",
    "visitor_home_country",
]
