"""Registry of all queries and jobs by name. Each is called as ``query(spark, source)`` and returns a DataFrame."""

from fleetlens.jobs.bundle import collect_report_bundle
from fleetlens.jobs.csv_reports import (
    approval_events_report,
    approval_metrics_report,
    block_analysis_report,
    database_error_report,
    rule_approvals_report,
    unapproved_file_report,
)
from fleetlens.jobs.exports import (
    event_csv_export,
    fixed_width_export,
    unapproved_chunk_export,
)
from fleetlens.jobs.load_report import fleet_load_report
from fleetlens.jobs.maintenance import (
    empty_group_marking,
    file_prevalence_refresh,
    inventory_queue_merge,
    pruned_event_store,
)
from fleetlens.jobs.nightly_prune import nightly_prune_run
from fleetlens.jobs.preparation import snapshot_preparation
from fleetlens.jobs.prune_reports import (
    daily_prune_report,
    dictionary_pruning_report,
    file_purge_report,
)
from fleetlens.models.capacity import event_volume_forecast, task_duration_model
from fleetlens.models.clusters import host_activity_clusters
from fleetlens.models.rule_synthesis import rule_set_synthesis
from fleetlens.models.threat import file_threat_scores
from fleetlens.plans.agent_errors import error_context, error_recovery_times
from fleetlens.plans.approvals import (
    approval_events,
    approval_metrics,
    inventory_counts,
    policy_coverage_rollup,
    rule_approvals_daily,
    rule_risk_audit,
    unapproved_event_counts,
)
from fleetlens.plans.delivery import (
    approx_arrival_lag,
    approx_daily_reach,
    host_delivery_lag,
    host_volume_anomalies,
    undelivered_events_timeline,
)
from fleetlens.plans.details import event_details
from fleetlens.plans.dictionaries import (
    approx_orphan_share,
    dictionary_holders,
    orphan_entries,
    orphan_space,
    orphans_after_purge,
)
from fleetlens.plans.enforcement import (
    block_analysis,
    block_causes,
    block_to_approval_delay,
    enforcement_events,
    top_blocked_files,
)
from fleetlens.plans.hosts import (
    duplicate_hosts,
    host_status,
    initialization_dates,
    similar_host_inventories,
)
from fleetlens.plans.lineage import (
    installer_families,
    installer_trust_reach,
    writer_influence,
)
from fleetlens.plans.load import (
    agent_sync_percent,
    daily_throughput,
    host_load_averages,
    performance_history,
    queue_backlog,
)
from fleetlens.plans.profiles import file_profiles
from fleetlens.plans.quality import (
    dangling_reference_audit,
    snapshot_file_audit,
    snapshot_load_validation,
    table_footprint,
)
from fleetlens.plans.retention import (
    deleted_instance_retention,
    dependent_event_retention,
    event_age_retention,
    event_log_extent,
    event_size_retention,
    file_purge_fallout,
    file_purge_funnel,
    file_purge_ledger,
    instance_group_retention,
    stale_tracked_hosts,
)
from fleetlens.plans.rules import (
    compiled_rule_patterns,
    effective_rules,
    rule_macro_expansion,
    rule_usage,
)
from fleetlens.plans.settings import retention_settings
from fleetlens.plans.tuning import (
    approx_noisy_processes,
    directory_rollup,
    product_bundles,
    publisher_approval_impact,
    rule_suggestions,
)
from fleetlens.plans.unapproved import (
    best_rule_match,
    rule_removal_impact,
    rule_shadowing,
    time_chunk_plan,
    unapproved_candidates,
    unapproved_files,
)
from fleetlens.streaming.approvals import (
    stream_file_spread,
    stream_rule_approvals,
    stream_rule_match,
)
from fleetlens.streaming.blocks import stream_block_counts, stream_block_sessions
from fleetlens.streaming.health import stream_agent_health, stream_error_context
from fleetlens.streaming.intake import stream_event_ingest, stream_resend_dedup

QUERIES = {
    query.__name__: query
    for query in (
        collect_report_bundle,
        approval_metrics_report,
        rule_approvals_report,
        block_analysis_report,
        approval_events_report,
        database_error_report,
        unapproved_file_report,
        event_csv_export,
        fixed_width_export,
        unapproved_chunk_export,
        fleet_load_report,
        snapshot_preparation,
        nightly_prune_run,
        pruned_event_store,
        empty_group_marking,
        file_prevalence_refresh,
        inventory_queue_merge,
        daily_prune_report,
        file_purge_report,
        dictionary_pruning_report,
        task_duration_model,
        event_volume_forecast,
        host_activity_clusters,
        rule_set_synthesis,
        file_threat_scores,
        error_context,
        error_recovery_times,
        inventory_counts,
        unapproved_event_counts,
        approval_metrics,
        policy_coverage_rollup,
        rule_approvals_daily,
        rule_risk_audit,
        approval_events,
        host_delivery_lag,
        approx_arrival_lag,
        undelivered_events_timeline,
        host_volume_anomalies,
        approx_daily_reach,
        file_profiles,
        event_details,
        orphan_entries,
        orphan_space,
        approx_orphan_share,
        dictionary_holders,
        orphans_after_purge,
        enforcement_events,
        block_causes,
        block_analysis,
        top_blocked_files,
        block_to_approval_delay,
        initialization_dates,
        host_status,
        duplicate_hosts,
        similar_host_inventories,
        installer_trust_reach,
        installer_families,
        writer_influence,
        agent_sync_percent,
        host_load_averages,
        queue_backlog,
        daily_throughput,
        performance_history,
        snapshot_load_validation,
        snapshot_file_audit,
        table_footprint,
        dangling_reference_audit,
        deleted_instance_retention,
        instance_group_retention,
        event_age_retention,
        event_log_extent,
        event_size_retention,
        dependent_event_retention,
        file_purge_funnel,
        file_purge_ledger,
        file_purge_fallout,
        stale_tracked_hosts,
        effective_rules,
        rule_macro_expansion,
        compiled_rule_patterns,
        rule_usage,
        retention_settings,
        publisher_approval_impact,
        rule_suggestions,
        directory_rollup,
        approx_noisy_processes,
        product_bundles,
        unapproved_candidates,
        time_chunk_plan,
        best_rule_match,
        rule_shadowing,
        rule_removal_impact,
        unapproved_files,
        stream_rule_approvals,
        stream_rule_match,
        stream_file_spread,
        stream_block_counts,
        stream_block_sessions,
        stream_agent_health,
        stream_error_context,
        stream_event_ingest,
        stream_resend_dedup,
    )
}
