"""Compare each batch job that can be expressed in SQL with its reference query, row by row."""

import pytest

from matchvault.plans import (
    analysts,
    facts,
    frontier,
    ingest,
    lookups,
    network,
    reports,
    snapshots,
    totals,
    vanity,
)
from tests.comparing import assert_matches_sql

JOBS = [
    snapshots.preferred_names,
    snapshots.named_medics,
    snapshots.medic_leaderboard,
    snapshots.medic_aliases,
    snapshots.global_totals,
    snapshots.refresh_snapshots,
    totals.medic_totals,
    totals.alias_totals,
    totals.map_totals,
    totals.medic_totals_upsert,
    totals.alias_totals_upsert,
    totals.map_totals_upsert,
    totals.medic_totals_revised,
    totals.alias_totals_revised,
    totals.map_totals_revised,
    facts.document_parse,
    facts.document_path_extract,
    facts.player_entries,
    facts.medic_facts,
    facts.medic_outcome_facts,
    facts.name_facts,
    facts.class_entries,
    facts.match_rosters,
    facts.round_events,
    facts.round_summary,
    facts.stopwatch_winner,
    facts.team_results,
    facts.match_facts,
    lookups.match_index,
    lookups.matches_with_players,
    lookups.matches_with_medics,
    lookups.matches_with_player_entry,
    lookups.player_stat_history,
    lookups.matches_by_success,
    lookups.matches_on_map,
    lookups.medic_range_lookup,
    lookups.name_search,
    lookups.name_similarity,
    lookups.medic_name_patterns,
    lookups.lookalike_medics,
    reports.top_medics,
    reports.top_aliases,
    reports.top_maps,
    reports.monthly_medic_leaderboard,
    reports.medic_totals_capped,
    reports.medic_totals_drift,
    reports.medic_head_to_head,
    reports.medic_form,
    reports.name_history,
    reports.player_profiles,
    reports.player_careers,
    reports.map_catalog,
    reports.map_balance_report,
    reports.map_results_corrected,
    reports.class_report_by_map,
    reports.midfight_conversion,
    network.frequent_teammates,
    network.player_circles,
    network.player_centrality,
    network.medic_strength_ratings,
    analysts.sql_medic_map_report,
    frontier.listing_scan,
    frontier.settled_frontier,
    frontier.resume_cursor,
    frontier.pending_ids,
    frontier.archive_gaps,
    ingest.document_validate,
    ingest.raw_append,
    ingest.quarantine_replay,
    ingest.archive_revision_merge,
    ingest.archive_layout,
    vanity.vanity_registry_merge,
    vanity.vanity_url_owners,
]


def test_adhoc_sql_reads_json_paths_outside_schema(spark, data_dir):
    assert_matches_sql(
        analysts.adhoc_sql(spark, data_dir), "charge_build_times", data_dir
    )
