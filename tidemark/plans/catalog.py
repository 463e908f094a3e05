"""Every named job of the library, by name; each takes ``(spark, folder)``."""

from __future__ import annotations

from tidemark.plans import (function_jobs, history_jobs, incremental_jobs, quality_jobs, relational_jobs, report_jobs, seed_jobs, shop_jobs, stream_jobs)

JOBS = {
    "stg_customers": shop_jobs.stg_customers,
    "stg_orders": shop_jobs.stg_orders,
    "stg_payments": shop_jobs.stg_payments,
    "mart_customers": shop_jobs.mart_customers,
    "mart_orders": shop_jobs.mart_orders,
    "model_ephemeral": shop_jobs.model_ephemeral,
    "fn_dateadd": function_jobs.fn_dateadd,
    "fn_datediff": function_jobs.fn_datediff,
    "fn_intervals_between": function_jobs.fn_intervals_between,
    "fn_date_trunc": function_jobs.fn_date_trunc,
    "fn_last_day": function_jobs.fn_last_day,
    "fn_current_timestamp": function_jobs.fn_current_timestamp,
    "fn_split_part": function_jobs.fn_split_part,
    "fn_string_functions": function_jobs.fn_string_functions,
    "fn_hash": function_jobs.fn_hash,
    "fn_surrogate_key": function_jobs.fn_surrogate_key,
    "fn_cast": function_jobs.fn_cast,
    "filter_predicates": relational_jobs.filter_predicates,
    "conditional_values": relational_jobs.conditional_values,
    "null_safe_equals": relational_jobs.null_safe_equals,
    "limit_preview": relational_jobs.limit_preview,
    "union_all": relational_jobs.union_all,
    "set_intersect": relational_jobs.set_intersect,
    "set_except": relational_jobs.set_except,
    "distinct_rows": relational_jobs.distinct_rows,
    "join_inner": relational_jobs.join_inner,
    "join_semi": relational_jobs.join_semi,
    "join_anti": relational_jobs.join_anti,
    "join_not_in": relational_jobs.join_not_in,
    "agg_bool_or": relational_jobs.agg_bool_or,
    "agg_any_value": relational_jobs.agg_any_value,
    "agg_listagg": relational_jobs.agg_listagg,
    "agg_listagg_limit": relational_jobs.agg_listagg_limit,
    "daily_visitors_approx": relational_jobs.daily_visitors_approx,
    "shopper_daily_activity": relational_jobs.shopper_daily_activity,
    "payment_reconciliation": relational_jobs.payment_reconciliation,
    "generate_series": relational_jobs.generate_series,
    "date_spine": relational_jobs.date_spine,
    "scan_event_time": relational_jobs.scan_event_time,
    "scan_sample_window": relational_jobs.scan_sample_window,
    "scan_empty": relational_jobs.scan_empty,
    "orders_keyed_load": incremental_jobs.orders_keyed_load,
    "inc_append": incremental_jobs.inc_append,
    "inc_composite_key": incremental_jobs.inc_composite_key,
    "inc_predicates": incremental_jobs.inc_predicates,
    "inc_default_strategy": incremental_jobs.inc_default_strategy,
    "orders_restart_after_stop": incremental_jobs.orders_restart_after_stop,
    "update_rows": incremental_jobs.update_rows,
    "dq_relation_diff": incremental_jobs.dq_relation_diff,
    "events_daily_microbatch": incremental_jobs.events_daily_microbatch,
    "inc_backfill_lookback": incremental_jobs.inc_backfill_lookback,
    "inc_new_rows_only": incremental_jobs.inc_new_rows_only,
    "scd2_initial": history_jobs.scd2_initial,
    "scd2_timestamp": history_jobs.scd2_timestamp,
    "scd2_check_all": history_jobs.scd2_check_all,
    "scd2_invalidate_deletes": history_jobs.scd2_invalidate_deletes,
    "scd2_tombstones": history_jobs.scd2_tombstones,
    "scd2_revive": history_jobs.scd2_revive,
    "scd2_valid_to_current": history_jobs.scd2_valid_to_current,
    "scd2_composite_key": history_jobs.scd2_composite_key,
    "scd2_meta_names": history_jobs.scd2_meta_names,
    "scd2_new_columns": history_jobs.scd2_new_columns,
    "scd2_change_set": history_jobs.scd2_change_set,
    "orders_snapshot_check": history_jobs.orders_snapshot_check,
    "seed_load_exports": seed_jobs.seed_load_exports,
    "seed_full_refresh": seed_jobs.seed_full_refresh,
    "seed_column_types": seed_jobs.seed_column_types,
    "seed_delimiter": seed_jobs.seed_delimiter,
    "fn_safe_cast": seed_jobs.fn_safe_cast,
    "fn_bool_to_text": seed_jobs.fn_bool_to_text,
    "contract_type_family": seed_jobs.contract_type_family,
    "schema_ignore": seed_jobs.schema_ignore,
    "schema_fail": seed_jobs.schema_fail,
    "schema_append_columns": seed_jobs.schema_append_columns,
    "schema_sync_columns": seed_jobs.schema_sync_columns,
    "schema_alter_type": seed_jobs.schema_alter_type,
    "dq_unique": quality_jobs.dq_unique,
    "dq_not_null": quality_jobs.dq_not_null,
    "dq_accepted_values": quality_jobs.dq_accepted_values,
    "dq_relationships": quality_jobs.dq_relationships,
    "dq_singular": quality_jobs.dq_singular,
    "dq_store_failures": quality_jobs.dq_store_failures,
    "shop_build_and_test": quality_jobs.shop_build_and_test,
    "dq_freshness": quality_jobs.dq_freshness,
    "contract_columns": quality_jobs.contract_columns,
    "contract_not_null": quality_jobs.contract_not_null,
    "contract_keys": quality_jobs.contract_keys,
    "contract_check_fk": quality_jobs.contract_check_fk,
    "layout_shard_key": quality_jobs.layout_shard_key,
    "layout_sort_key": quality_jobs.layout_sort_key,
    "layout_replicated": quality_jobs.layout_replicated,
    "layout_collation": quality_jobs.layout_collation,
    "write_table": quality_jobs.write_table,
    "write_view": quality_jobs.write_view,
    "events_stream_ingest": stream_jobs.events_stream_ingest,
    "orders_stream_keyed_load": stream_jobs.orders_stream_keyed_load,
    "events_shopper_version": history_jobs.events_shopper_version,
    "order_status_durations": history_jobs.order_status_durations,
    "email_last_owner": incremental_jobs.email_last_owner,
    "traffic_hourly": incremental_jobs.traffic_hourly,
    "purchases_monthly_restatement": incremental_jobs.purchases_monthly_restatement,
    "partner_contact_export": function_jobs.partner_contact_export,
    "exports_latest_per_shopper": seed_jobs.exports_latest_per_shopper,
    "publish_under_constraints": quality_jobs.publish_under_constraints,
    "dq_freshness_modified": quality_jobs.dq_freshness_modified,
    "scd2_removed_column": history_jobs.scd2_removed_column,
    "sales_by_period": report_jobs.sales_by_period,
    "cohort_retention": report_jobs.cohort_retention,
    "shopper_visits": report_jobs.shopper_visits,
    "checkout_funnel": report_jobs.checkout_funnel,
    "dq_volume_anomalies": quality_jobs.dq_volume_anomalies,
    "source_profile": quality_jobs.source_profile,
    "order_backlog_daily": history_jobs.order_backlog_daily,
    "scd2_check_invalidate_composite": history_jobs.scd2_check_invalidate_composite,
    "revenue_month_close": report_jobs.revenue_month_close,
    "order_last_touch": report_jobs.order_last_touch,
    "customer_value_scores": report_jobs.customer_value_scores,
}
