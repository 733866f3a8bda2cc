"""Registry of the jobs that run on a data directory, keyed by name.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that read or write warehouse tables also take
``warehouse_dir``. If it is omitted, they do a trial run against a new warehouse seeded from the data directory.
"""

from tablesync.history import memberships as membership_history
from tablesync.history import organizations as organization_history
from tablesync.models import groups, removal
from tablesync.plans import (
    extra_fields,
    extract,
    memberships,
    organizations,
    staging,
    sync,
)
from tablesync.quality import change_feed, completeness, drift, integrity
from tablesync.reports import estimates, views
from tablesync.reports import organizations as organization_reports
from tablesync.streaming import feeds as feed_streams
from tablesync.streaming import sync as sync_streams

JOBS = {
    job.__name__: job
    for job in (
        sync.sync_all,
        sync.sync_all_restart,
        sync.sync_organizations,
        sync.sync_extra_fields,
        sync.sync_memberships,
        sync.sync_with_retried_pages,
        sync.sync_memberships_guarded,
        sync.resync_late_landings,
        views.query_synced_tables,
        extract.read_landing_folder,
        extract.extract_organizations,
        extract.extract_memberships,
        extract.quarantine_org_records,
        extract.changed_since_yesterday,
        staging.stage_with_inferred_schema,
        organizations.load_organizations,
        organizations.upsert_newer_organizations,
        organizations.diff_organizations,
        organizations.dedupe_latest_org_record,
        organizations.find_merge_key_conflicts,
        organizations.repair_organizations,
        extra_fields.load_extra_fields,
        extra_fields.load_extra_fields_initial,
        extra_fields.replace_extra_fields_clearing,
        extra_fields.dedupe_first_org_record,
        extra_fields.flatten_extra_fields,
        extra_fields.diff_extra_fields,
        memberships.load_memberships,
        memberships.load_memberships_by_content,
        memberships.delete_vanished_memberships,
        memberships.membership_delta,
        memberships.merge_staged_memberships,
        memberships.refresh_membership_org_names,
        memberships.diff_memberships,
        memberships.diff_memberships_by_content,
        memberships.publish_membership_versions,
        completeness.check_feed_completeness,
        completeness.list_pages_to_refetch,
        completeness.walk_page_chains,
        drift.detect_schema_drift,
        drift.infer_extra_field_types,
        change_feed.org_merge_metrics,
        change_feed.feed_overlap_report,
        change_feed.lookback_coverage_gaps,
        change_feed.find_stale_overwrites,
        integrity.find_orphan_rows,
        integrity.delete_orphan_attributes,
        integrity.default_membership_conflicts,
        integrity.link_duplicate_organizations,
        organization_history.org_version_history,
        organization_history.org_column_change_log,
        organization_history.extra_field_history,
        organization_history.organizations_as_of,
        membership_history.membership_change_feed,
        membership_history.membership_intervals,
        membership_history.membership_churn_by_org,
        membership_history.memberships_with_org_as_of,
        organization_reports.extra_fields_wide,
        organization_reports.org_overview,
        estimates.approx_distinct_org_keys,
        estimates.approx_sync_lag,
        estimates.approx_hot_organizations,
        estimates.approx_snapshot_turnover,
        removal.predict_membership_removal,
        groups.suggest_org_group,
        sync_streams.stream_sync_organizations,
        sync_streams.stream_sync_extra_fields,
        sync_streams.stream_sync_memberships,
        feed_streams.stream_dedupe_org_records,
        feed_streams.stream_feed_progress,
        feed_streams.stream_org_change_counts,
    )
}
