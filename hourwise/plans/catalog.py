"""Catalog of every job by name, for the command line and the tests."""

from __future__ import annotations

from hourwise.plans import features, forecasts, load, operation, recovery, tables, training

JOBS = {
    "hourly_load": load.hourly_load,
    "incomplete_days": load.incomplete_days,
    "history_completeness_gate": load.history_completeness_gate,
    "actual_day_gate": load.actual_day_gate,
    "clock_hour_fold": load.clock_hour_fold,
    "spring_gap_fill": load.spring_gap_fill,
    "same_hour_yesterday_baseline": load.same_hour_yesterday_baseline,
    "naive_baseline_summary": load.naive_baseline_summary,
    "load_lag_features": load.load_lag_features,
    "history_cutoff": load.history_cutoff,
    "warmup_days": load.warmup_days,
    "revision_impact_days": load.revision_impact_days,
    "ingest_load_readings": load.ingest_load_readings,
    "raw_load_as_of": load.raw_load_as_of,
    "raw_load_range_scan": load.raw_load_range_scan,
    "reading_conflicts": load.reading_conflicts,
    "invalid_readings": load.invalid_readings,
    "series_quality_report": load.series_quality_report,
    "revision_lateness": load.revision_lateness,
    "local_clock_labels": load.local_clock_labels,
    "local_day_horizon": load.local_day_horizon,
    "dst_day_audit": load.dst_day_audit,
    "newest_run_per_date": forecasts.newest_run_per_date,
    "recent_runs": forecasts.recent_runs,
    "latest_run_for_date": forecasts.latest_run_for_date,
    "oldest_unreconciled_run": forecasts.oldest_unreconciled_run,
    "latest_model_version": forecasts.latest_model_version,
    "run_values_ordered": forecasts.run_values_ordered,
    "model_registry_check": forecasts.model_registry_check,
    "attach_actuals": forecasts.attach_actuals,
    "daily_scorecard": forecasts.daily_scorecard,
    "forecast_error_summary": forecasts.forecast_error_summary,
    "conformal_adjustment": forecasts.conformal_adjustment,
    "approx_conformal_adjustment": forecasts.approx_conformal_adjustment,
    "calibrated_intervals": forecasts.calibrated_intervals,
    "operator_forecast_hourly": forecasts.operator_forecast_hourly,
    "operator_comparison": forecasts.operator_comparison,
    "relative_date_range": forecasts.relative_date_range,
    "current_forecasts": forecasts.current_forecasts,
    "current_daily_metrics": forecasts.current_daily_metrics,
    "range_summary": forecasts.range_summary,
    "dashboard_data": forecasts.dashboard_data,
    "horizon_integrity_check": forecasts.horizon_integrity_check,
    "holiday_lookup": features.holiday_lookup,
    "holiday_vocabulary": features.holiday_vocabulary,
    "calendar_fields": features.calendar_fields,
    "decode_weather_payloads": features.decode_weather_payloads,
    "weather_payload_errors": features.weather_payload_errors,
    "ingest_weather": features.ingest_weather,
    "weather_join": features.weather_join,
    "labeled_features": features.labeled_features,
    "forecast_day_features": features.forecast_day_features,
    "value_check": features.value_check,
    "temporal_splits": features.temporal_splits,
    "split_order_check": features.split_order_check,
    "model_input_gate": features.model_input_gate,
    "weather_coverage": features.weather_coverage,
    "materialize_hourly_load": tables.materialize_hourly_load,
    "materialize_hourly_weather": tables.materialize_hourly_weather,
    "materialize_model_features": tables.materialize_model_features,
    "versioned_feature_scan": tables.versioned_feature_scan,
    "upsert_forecast_actuals": tables.upsert_forecast_actuals,
    "upsert_daily_metrics": tables.upsert_daily_metrics,
    "reconcile_forecasts": tables.reconcile_forecasts,
    "reconcile_oldest_pending": tables.reconcile_oldest_pending,
    "get_or_create_runs": tables.get_or_create_runs,
    "backfill_load": tables.backfill_load,
    "backfill_weather": recovery.backfill_weather,
    "quarantined_inputs": recovery.quarantined_inputs,
    "history_catch_up": recovery.history_catch_up,
    "forecast_readiness": operation.forecast_readiness,
    "refresh_model_features": operation.refresh_model_features,
    "operational_replay": operation.operational_replay,
    "operator_rival_intervals": forecasts.operator_rival_intervals,
    "streaming_load_ingest": tables.streaming_load_ingest,
    "streaming_weather_ingest": tables.streaming_weather_ingest,
    "streaming_reconcile": tables.streaming_reconcile,
    "round_selection": training.round_selection,
    "point_model_train": training.point_model_train,
    "quantile_models_train": training.quantile_models_train,
    "fixed_round_refit": training.fixed_round_refit,
    "historical_training": training.historical_training,
    "production_refit": training.production_refit,
    "calibrate_model_intervals": training.calibrate_model_intervals,
    "evaluation_report": training.evaluation_report,
    "batch_scoring": training.batch_scoring,
    "daily_forecast": training.daily_forecast,
}
