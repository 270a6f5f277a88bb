"""Every named batch job, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helpwise.plans import (
    absorption, corrections, deflection, facts, maintenance, quality, reports, risk, search, sharing, sketches, upkeep,
    versions,
)

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "clean_events": deflection.clean_events,
    "bad_event_rows": deflection.bad_event_rows,
    "deflection_verdicts": deflection.deflection_verdicts,
    "deflection_rollup": deflection.deflection_rollup,
    "event_dedup": maintenance.event_dedup_table,
    "current_user_profiles": maintenance.current_profiles_table,
    "verdict_restatement": maintenance.verdict_restatement,
    "faq_deflection_rate": reports.faq_deflection_rate,
    "category_deflection_rate": reports.category_deflection_rate,
    "deflection_by_plan": reports.deflection_by_plan,
    "deflection_by_country": reports.deflection_by_country,
    "daily_deflection_trend": reports.daily_deflection_trend,
    "deflection_rollup_daily": reports.deflection_rollup_daily,
    "sliding_deflection_rate": reports.sliding_deflection_rate,
    "faq_failure_leaderboard": reports.faq_failure_leaderboard,
    "faq_to_issue_failures": reports.faq_to_issue_failures,
    "tickets_without_read": reports.tickets_without_read,
    "read_ticket_gaps": reports.read_ticket_gaps,
    "user_event_pairs": reports.user_event_pairs,
    "user_last_action": reports.user_last_action,
    "pending_reads": reports.pending_reads,
    "verdict_outcome_breakdown": reports.verdict_outcome_breakdown,
    "user_activity_summary": reports.user_activity_summary,
    "ticket_read_paths": reports.ticket_read_paths,
    "gap_minute_histogram": reports.gap_minute_histogram,
    "deflection_threshold_sweep": reports.deflection_threshold_sweep,
    "faq_next_read_transitions": reports.faq_next_read_transitions,
    "faq_dwell_time": reports.faq_dwell_time,
    "deflection_by_signup_tenure": reports.deflection_by_signup_tenure,
    "hourly_deflection_profile": reports.hourly_deflection_profile,
    "timeout_followup_tickets": reports.timeout_followup_tickets,
    "retired_faq_traffic": reports.retired_faq_traffic,
    "user_deflection_summary": reports.user_deflection_summary,
    "top_active_users": reports.top_active_users,
    "ticket_volume_by_queue": reports.ticket_volume_by_queue,
    "deflection_by_language_match": reports.deflection_by_language_match,
    "user_sessions": reports.user_sessions,
    "failed_deflections": reports.failed_deflections,
    "late_ticket_deflections": reports.late_ticket_deflections,
    "timeout_deflections": reports.timeout_deflections,
    "related_faqs": reports.related_faqs,
    "deflection_fact_table": facts.deflection_fact_table,
    "late_verdict_corrections": corrections.late_verdict_corrections,
    "event_line_repair": upkeep.event_line_repair,
    "deleted_account_erasure": upkeep.deleted_account_erasure,
    "ticket_risk_scores": risk.ticket_risk_scores,
    "faq_ticket_absorption": absorption.faq_ticket_absorption,
    "delivery_reconciliation": quality.delivery_reconciliation,
    "event_quality_report": quality.event_quality_report,
    "late_arrival_report": quality.late_arrival_report,
    "faq_read_counts": quality.faq_read_counts,
    "orphan_faq_reads": quality.orphan_faq_reads,
    "top_search_terms": search.top_search_terms,
    "search_term_heavy_hitters": search.search_term_heavy_hitters,
    "search_terms_before_ticket": search.search_terms_before_ticket,
    "search_outcomes": search.search_outcomes,
    "search_result_ranking": search.search_result_ranking,
    "missing_articles": reports.missing_articles,
    "shareable_event_log": sharing.shareable_event_log,
    "verdict_table_versions": versions.verdict_table_versions,
    "approx_distinct_readers_per_faq": sketches.approx_distinct_readers_per_faq,
    "approx_daily_active_users": sketches.approx_daily_active_users,
    "approx_gap_quantiles": sketches.approx_gap_quantiles,
    "approx_session_duration_quantiles": sketches.approx_session_duration_quantiles,
}
