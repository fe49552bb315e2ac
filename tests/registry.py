"""Every batch and stream job of the library with its DuckDB statement, when it has one."""

from clicklens.plans import adclicks, loads, offline, shop, streams, task_jobs

WITH_SQL = {
    "category_action_counts": (offline.category_action_counts, offline.CATEGORY_ACTION_COUNTS_SQL),
    "top_categories": (offline.top_categories, offline.TOP_CATEGORIES_SQL),
    "top_sessions_per_category": (offline.top_sessions_per_category, offline.TOP_SESSIONS_PER_CATEGORY_SQL),
    "page_visit_counts": (offline.page_visit_counts, offline.PAGE_VISIT_COUNTS_SQL),
    "page_transition_counts": (offline.page_transition_counts, offline.PAGE_TRANSITION_COUNTS_SQL),
    "all_page_transition_counts": (offline.all_page_transition_counts, offline.ALL_PAGE_TRANSITION_COUNTS_SQL),
    "page_conversion": (offline.page_conversion, offline.PAGE_CONVERSION_SQL),
    "page_dwell": (offline.page_dwell, offline.PAGE_DWELL_SQL),
    "avg_page_dwell": (offline.avg_page_dwell, offline.AVG_PAGE_DWELL_SQL),
    "daily_category_counts": (offline.daily_category_counts, offline.DAILY_CATEGORY_COUNTS_SQL),
    "all_page_conversion": (offline.all_page_conversion, offline.ALL_PAGE_CONVERSION_SQL),
    "top_categories_per_area": (offline.top_categories_per_area, offline.TOP_CATEGORIES_PER_AREA_SQL),
    "area_top_products": (offline.area_top_products, offline.AREA_TOP_PRODUCTS_SQL),
    "session_summary": (offline.session_summary, offline.SESSION_SUMMARY_SQL),
    "page_entry_exit_counts": (offline.page_entry_exit_counts, offline.PAGE_ENTRY_EXIT_COUNTS_SQL),
    "session_page_sequences": (offline.session_page_sequences, offline.SESSION_PAGE_SEQUENCES_SQL),
    "action_validation_report": (offline.action_validation_report, offline.ACTION_VALIDATION_REPORT_SQL),
    "filter_dates": (offline.filter_dates, offline.FILTER_DATES_SQL),
    "category_events": (offline.category_events, offline.CATEGORY_EVENTS_SQL),
    "explode_listed_ids": (offline.explode_listed_ids, offline.EXPLODE_LISTED_IDS_SQL),
    "load_user_visit_action": (loads.load_user_visit_action, loads.LOAD_USER_VISIT_ACTION_SQL),
    "load_dimension_tables": (loads.load_dimension_tables, loads.LOAD_DIMENSION_TABLES_SQL),
    "parse_task_conditions": (task_jobs.parse_conditions, task_jobs.PARSE_TASK_CONDITIONS_SQL),
    "filtered_action_counts": (task_jobs.filtered_action_counts, task_jobs.FILTERED_ACTION_COUNTS_SQL),
    "category_top10_job": (task_jobs.run_category_top10_job, task_jobs.CATEGORY_TOP10_JOB_SQL),
    "category_session_top10_job": (task_jobs.run_category_session_top10_job,
                                   task_jobs.CATEGORY_SESSION_TOP10_JOB_SQL),
    "page_flow_job": (task_jobs.run_page_flow_job, task_jobs.PAGE_FLOW_JOB_SQL),
    "page_dwell_job": (task_jobs.run_page_dwell_job, task_jobs.PAGE_DWELL_JOB_SQL),
    "ad_line_quarantine": (adclicks.ad_line_quarantine, adclicks.AD_LINE_QUARANTINE_SQL),
    "ad_user_daily_clicks": (adclicks.ad_user_daily_clicks, adclicks.AD_USER_DAILY_CLICKS_SQL),
    "detect_blacklist": (adclicks.detect_blacklist, adclicks.DETECT_BLACKLIST_SQL),
    "detect_blacklist_strict": (adclicks.detect_blacklist_strict, adclicks.DETECT_BLACKLIST_STRICT_SQL),
    "enforce_blacklist": (adclicks.enforce_blacklist, adclicks.ENFORCE_BLACKLIST_SQL),
    "ban_events": (adclicks.ban_events, adclicks.BAN_EVENTS_SQL),
    "admitted_geo_daily_clicks": (adclicks.admitted_geo_daily_clicks, adclicks.ADMITTED_GEO_DAILY_CLICKS_SQL),
    "ad_geo_daily_clicks": (adclicks.ad_geo_daily_clicks, adclicks.AD_GEO_DAILY_CLICKS_SQL),
    "ad_area_daily_clicks": (adclicks.ad_area_daily_clicks, adclicks.AD_AREA_DAILY_CLICKS_SQL),
    "top_ads_per_area": (adclicks.top_ads_per_area, adclicks.TOP_ADS_PER_AREA_SQL),
    "top_ads_json": (adclicks.top_ads_json, adclicks.TOP_ADS_JSON_SQL),
    "top_ads_json_array": (adclicks.top_ads_json_array, adclicks.TOP_ADS_JSON_ARRAY_SQL),
    "exclude_blacklisted_clicks": (adclicks.exclude_blacklisted_clicks, adclicks.EXCLUDE_BLACKLISTED_CLICKS_SQL),
    "daily_ad_reach": (adclicks.daily_ad_reach, adclicks.DAILY_AD_REACH_SQL),
    "approx_heavy_hitter_ads": (adclicks.approx_heavy_hitter_ads, adclicks.HEAVY_HITTER_ADS_SQL),
    "geo_counter_export": (adclicks.geo_counter_export, adclicks.GEO_COUNTER_EXPORT_SQL),
    "ad_user_counter_export": (adclicks.ad_user_counter_export, adclicks.AD_USER_COUNTER_EXPORT_SQL),
    "blacklist_merge": (adclicks.blacklist_merge, adclicks.BLACKLIST_MERGE_SQL),
    "read_geo_counter": (adclicks.read_geo_counter, adclicks.READ_GEO_COUNTER_SQL),
    "click_buckets": (adclicks.click_buckets, adclicks.CLICK_BUCKETS_SQL),
    "click_buckets_1s": (adclicks.click_buckets_1s, adclicks.CLICK_BUCKETS_1S_SQL),
    "click_trend": (adclicks.click_trend, adclicks.CLICK_TREND_SQL),
    "late_click_report": (adclicks.late_click_report, adclicks.LATE_CLICK_REPORT_SQL),
    "session_length_distribution": (offline.session_length_distribution, offline.SESSION_LENGTH_DISTRIBUTION_SQL),
    "page_funnel_job": (task_jobs.run_page_funnel_job, task_jobs.PAGE_FUNNEL_JOB_SQL),
    "ad_payment_attribution_job": (shop.ad_payment_attribution_job, shop.AD_PAYMENT_ATTRIBUTION_SQL),
    "ordered_together": (shop.ordered_together, shop.ORDERED_TOGETHER_SQL),
    "search_keyword_report": (shop.search_keyword_report, shop.SEARCH_KEYWORD_REPORT_SQL),
    "category_purchase_funnel": (shop.category_purchase_funnel, shop.CATEGORY_PURCHASE_FUNNEL_SQL),
    "user_retention": (shop.user_retention, shop.USER_RETENTION_SQL),
    "customer_group_report_job": (shop.customer_group_report_job, shop.CUSTOMER_GROUP_REPORT_SQL),
    "daily_category_ranking_job": (shop.daily_category_ranking_job, shop.DAILY_CATEGORY_RANKING_SQL),
    "crawler_filter_job": (shop.crawler_filter_job, shop.CRAWLER_FILTER_SQL),
    "unpaid_orders_job": (shop.unpaid_orders_job, shop.UNPAID_ORDERS_SQL),
    "user_recommendations_job": (shop.user_recommendations_job, shop.USER_RECOMMENDATIONS_SQL),
    "seller_report_job": (shop.seller_report_job, shop.SELLER_REPORT_SQL),
    "ad_billing_job": (adclicks.ad_billing_job, adclicks.AD_BILLING_SQL),
    "category_product_top": (offline.category_product_top, offline.CATEGORY_PRODUCT_TOP_SQL),
}

STREAMS_WITH_SQL = {
    "admitted_clicks_stream_job": (streams.admitted_clicks_stream_job, streams.ADMITTED_CLICKS_STREAM_JOB_SQL),
    "ad_log_ingest": (streams.ad_log_ingest, streams.AD_LOG_INGEST_SQL),
    "stream_ad_user_daily_clicks": (streams.stream_ad_user_daily_clicks, streams.STREAM_AD_USER_DAILY_CLICKS_SQL),
    "stream_detect_blacklist": (streams.stream_detect_blacklist, streams.STREAM_DETECT_BLACKLIST_SQL),
    "stream_top_ads_per_area": (streams.stream_top_ads_per_area, streams.STREAM_TOP_ADS_PER_AREA_SQL),
    "stream_click_buckets": (streams.stream_click_buckets, streams.STREAM_CLICK_BUCKETS_SQL),
    "stream_late_click_report": (streams.stream_late_click_report, streams.STREAM_LATE_CLICK_REPORT_SQL),
    "stream_enforce_blacklist": (streams.stream_enforce_blacklist, streams.STREAM_ENFORCE_BLACKLIST_SQL),
    "blacklist_stream_job": (streams.blacklist_stream_job, streams.BLACKLIST_STREAM_JOB_SQL),
    "area_city_ad_stream_job": (streams.area_city_ad_stream_job, streams.AREA_CITY_AD_STREAM_JOB_SQL),
    "area_top3_ads_stream_job": (streams.area_top3_ads_stream_job, streams.AREA_TOP3_ADS_STREAM_JOB_SQL),
    "ad_click_trend_stream_job": (streams.ad_click_trend_stream_job, streams.AD_CLICK_TREND_STREAM_JOB_SQL),
}
