"""Mapping of CLI command names to the library functions they run."""

from collections.abc import Callable

from accesslake.anomaly import endpoints, incidents, scoring, selection, tuning
from accesslake.jobs import detection, logs, metrics, quality, reports, retention
from accesslake.landing import compaction, inspection
from accesslake.operators import (
    audits,
    calls,
    delivery,
    lookback,
    sessions,
    sketches,
    transitions,
    trends,
    validation,
    windows,
)
from accesslake.streaming import chain, clock_guard, ingest, retraining
from accesslake.streaming import detection as live_detection
from accesslake.streaming import metrics as live_metrics

COMMAND_GROUPS: dict[str, dict[str, Callable]] = {
    "From the topic to the logs table": {
        "ingest": ingest.start_ingest,
        "ingest-distinct": ingest.start_deduped_ingest,
        "ingest-validated": ingest.start_validation,
        "live-logs": ingest.start_raw_to_logs,
        "catch-up": chain.catch_up_and_report,
        "build-logs": logs.build_logs,
        "import-logs": logs.import_logs,
        "merge-raw": logs.merge_raw,
        "backfill": logs.backfill_day,
        "dedupe": logs.dedupe_logs,
        "expire": retention.expire_logs,
        "replay": logs.replay_topic,
        "publish": logs.publish_logs,
        "live-publish": ingest.start_publishing,
    },
    "Metrics tables": {
        "build-metrics": metrics.build_metrics,
        "upsert-metrics": metrics.upsert_raw,
        "roll-up": metrics.roll_up_metrics,
        "build-ip-table": metrics.build_ip_table,
        "build-ip-sketches": metrics.build_ip_sketches,
        "live-metrics": live_metrics.start_window_metrics,
        "live-upsert": live_metrics.start_metrics_upsert,
        "live-features": live_metrics.start_ip_features,
        "live-guarded-features": clock_guard.start_guarded_ip_features,
        "live-distinct-ips": live_metrics.start_distinct_ips,
        "live-response-times": live_metrics.start_response_times,
        "live-top-ips": live_metrics.start_hourly_top_ips,
    },
    "Reports": {
        "endpoints": reports.endpoint_report,
        "ip": reports.ip_report,
        "top-ips": reports.top_ips_report,
        "response-times": reports.response_time_report,
        "answer-endpoints": calls.answer_endpoint_calls,
        "answer-ip": calls.answer_ip_calls,
        "answer-top-ips": calls.answer_top_ip_calls,
        "answer-response-times": calls.answer_response_time_calls,
        "endpoint-top-ips": lookback.top_ips_per_endpoint,
        "endpoint-percentiles": lookback.endpoint_response_percentiles,
        "endpoint-change": lookback.endpoint_change,
        "endpoint-totals": trends.window_metrics_with_totals,
        "endpoint-history": trends.rolling_endpoint_metrics,
        "status-rates": trends.daily_status_rates,
        "latency-spikes": trends.latency_spikes,
        "outages": trends.outages,
        "user-agents": lookback.user_agent_traffic,
        "sessions": sessions.ip_sessions,
        "transitions": transitions.endpoint_transitions,
        "hourly-percentiles": sketches.hourly_response_percentiles,
        "distinct-ips": sketches.distinct_ips_by_look_back,
        "heavy-ips": sketches.daily_heavy_ips,
    },
    "Data quality": {
        "quarantine": quality.quarantine_messages,
        "repair": quality.repair_messages,
        "live-clock-quarantine": clock_guard.start_clock_quarantine,
        "account": clock_guard.account_for_messages,
        "validate": quality.validate_logs,
        "violations": validation.violations_by_hour,
        "census": audits.field_census,
        "profile": audits.column_profile,
        "reconcile": delivery.reconcile_partitions,
        "delays": delivery.delivery_delays,
        "lateness": delivery.lateness_audit,
    },
    "The landing folder": {
        "inspect": inspection.inspect_files,
        "preview": inspection.preview_files,
        "column-drift": inspection.column_drift,
        "union": inspection.union_files,
        "compact": compaction.compact,
    },
    "Anomaly detection": {
        "features": windows.ip_features,
        "train": detection.train_model,
        "refine": detection.refine_model,
        "calibrate": detection.calibrate_model,
        "score": scoring.score,
        "detect": detection.export_anomalies,
        "live-score": live_detection.start_scoring,
        "live-detect": live_detection.start_detector,
        "live-retrain": retraining.start_retraining_detector,
        "episodes": incidents.episodes,
        "live-episodes": live_detection.start_episodes,
        "explain": incidents.endpoint_breakdown,
        "sweep": tuning.threshold_sweep,
        "model-drift": tuning.hourly_drift,
        "backtest": tuning.daily_backtest,
        "choose-k": selection.compare_cluster_counts,
        "train-endpoints": detection.train_endpoint_models,
        "calibrate-endpoints": detection.train_endpoint_detectors,
        "detect-endpoints": endpoints.endpoint_anomalies,
        "live-detect-endpoints": live_detection.start_endpoint_scoring,
    },
}

COMMANDS = {
    name: job for group in COMMAND_GROUPS.values() for name, job in group.items()
}
