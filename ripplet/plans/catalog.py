"""The jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ripplet.plans import ads, baskets, intake, logins, retail, sensors, survey, trading, weather

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "invoice_flatten": retail.invoice_flatten,
    "loyalty_notifications": retail.loyalty_notifications,
    "customer_rewards": retail.customer_rewards,
    "invoice_header_project": retail.invoice_header_project,
    "store_daily_sales": retail.store_daily_sales,
    "store_daily_distinct_cards": retail.store_daily_distinct_cards,
    "card_daily_loyalty_points": retail.card_daily_loyalty_points,
    "invoice_message_decode": retail.invoice_message_decode,
    "invoice_envelope_encode": retail.invoice_envelope_encode,
    "loyalty_message_fields": retail.loyalty_message_fields,
    "invoice_topic_flatten": retail.invoice_topic_flatten,
    "loyalty_points_publish": retail.loyalty_points_publish,
    "invoice_fanout": retail.invoice_fanout,
    "rewards_chained_jobs": retail.rewards_chained_jobs,
    "invoice_message_dedup": retail.invoice_message_dedup,
    "store_hourly_sales": retail.store_hourly_sales,
    "invoice_quarantine": intake.invoice_quarantine,
    "topic_delivery_audit": intake.topic_delivery_audit,
    "store_sales_forecast": retail.store_sales_forecast,
    "card_scores": baskets.card_scores,
    "item_pairs": baskets.item_pairs,
    "store_top_items": baskets.store_top_items,
    "card_recommendations": baskets.card_recommendations,
    "trade_message_decode": trading.trade_message_decode,
    "trade_side_split": trading.trade_side_split,
    "broker_window_totals": trading.broker_window_totals,
    "broker_amount_quantiles": trading.broker_amount_quantiles,
    "tumbling_trade_totals": trading.tumbling_trade_totals,
    "trade_totals_append_mode": trading.trade_totals_append_mode,
    "trade_window_result_table": trading.trade_window_result_table,
    "trade_running_net_position": trading.trade_running_net_position,
    "broker_running_net_position": trading.broker_running_net_position,
    "sensor_line_messages": sensors.sensor_line_messages,
    "sensor_reading_decode": sensors.sensor_reading_decode,
    "sliding_sensor_max": sensors.sliding_sensor_max,
    "sliding_sensor_max_append": sensors.sliding_sensor_max_append,
    "sensor_outages": sensors.sensor_outages,
    "sensor_anomalies": sensors.sensor_anomalies,
    "login_user_enrich": logins.login_user_enrich,
    "login_enrich_upsert": logins.login_enrich_upsert,
    "login_retention": logins.login_retention,
    "impression_click_join": ads.impression_click_join,
    "impression_click_watermark_join": ads.impression_click_watermark_join,
    "impression_click_interval_join": ads.impression_click_interval_join,
    "impression_click_left_join": ads.impression_click_left_join,
    "topic_click_credit": ads.topic_click_credit,
    "campaigner_click_counts": ads.campaigner_click_counts,
    "campaigner_hourly_clicks": ads.campaigner_hourly_clicks,
    "weather_record_map": weather.weather_record_map,
    "station_moving_average": weather.station_moving_average,
    "station_first_n_average": weather.station_first_n_average,
    "warmup_stations": weather.warmup_stations,
    "station_hourly_series": weather.station_hourly_series,
    "survey_sql": survey.sql_over_view,
}
