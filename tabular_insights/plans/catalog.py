"""The batch queries by name, each a function of ``(spark, tables_dir)`` returning a DataFrame.

Used by the command line (``python -m tabular_insights query NAME ...``). Streaming reports are
not listed: they run over a landing folder of arriving files (see :mod:`tabular_insights.streaming`).
"""

from __future__ import annotations

from tabular_insights.plans import basket_queries, listing_queries, sample_queries

QUERIES = {
    "basket_report": basket_queries.run_basket_report,
    "parse_basket_lines": basket_queries.parsed_baskets,
    "read_basket_text": basket_queries.basket_text_lines,
    "basket_count": basket_queries.count_baskets,
    "explode_basket_items": basket_queries.basket_items,
    "distinct_products": basket_queries.list_distinct_products,
    "distinct_product_count": basket_queries.count_distinct_products,
    "product_frequency": basket_queries.frequency_of_products,
    "products_by_frequency": basket_queries.rank_products,
    "top_products": basket_queries.most_purchased,
    "write_product_list": basket_queries.product_list_file,
    "write_product_count": basket_queries.product_count_file,
    "write_top_products": basket_queries.top_products_file,
    "preview_baskets": basket_queries.show_baskets,
    "top_products_by_store": basket_queries.most_purchased_by_store,
    "distinct_products_by_store": basket_queries.store_product_range,
    "daily_product_frequency": basket_queries.daily_frequency,
    "approx_distinct_product_count": basket_queries.estimate_distinct_products,
    "approx_top_products": basket_queries.estimate_top_products,
    "basket_size_distribution": basket_queries.basket_sizes,
    "store_daily_baskets": basket_queries.store_days,
    "late_line_report": basket_queries.late_lines,
    "merged_product_spellings": basket_queries.product_spellings,
    "area_price_report": listing_queries.prices_by_area,
    "listing_price_estimates": listing_queries.price_estimates,
    "product_association_rules": basket_queries.product_rules,
    "basket_suggestions": basket_queries.basket_offers,
    "store_demand_forecast": basket_queries.demand_forecast,
    "best_value_listings": listing_queries.best_offers,
    "check_sample_labels": sample_queries.doubtful_labels,
    "closest_known_samples": sample_queries.closest_samples,
    "amenity_price_effects": listing_queries.amenity_prices,
    "tune_classifier": sample_queries.penalty_report,
    "new_sample_drift": sample_queries.sample_drift,
    "evaluate_classifier": sample_queries.holdout_metrics,
    "read_sample_csv": sample_queries.read_samples,
    "read_sample_csv_inferred": sample_queries.read_samples_inferred,
    "sample_count": sample_queries.count_samples,
    "sample_null_profile": sample_queries.sample_nulls,
    "preview_samples": sample_queries.show_samples,
    "rename_class_to_label": sample_queries.samples_with_label,
    "assemble_features": sample_queries.feature_vectors,
    "drop_raw_features": sample_queries.features_only,
    "index_labels": sample_queries.label_index,
    "keyed_train_test_split": sample_queries.keyed_split_rows,
    "split_sizes": sample_queries.keyed_split_sizes,
    "random_train_test_split": sample_queries.random_split_rows,
    "flower_classifier": sample_queries.run_flower_classifier,
    "prototype_classifier": sample_queries.run_prototype_classifier,
    "fit_logistic_l1": sample_queries.l1_coefficients,
    "fit_logistic_l2": sample_queries.l2_coefficients,
    "score_holdout": sample_queries.holdout_scores,
    "predict_class_index": sample_queries.class_index_predictions,
    "predict_class_name": sample_queries.class_name_predictions,
    "probe_predictions": sample_queries.probe_scores,
    "write_predictions_csv": sample_queries.predictions_file,
    "new_sample_null_profile": sample_queries.new_sample_nulls,
    "listing_report": listing_queries.run_listing_report,
    "read_listings": listing_queries.all_listings,
    "listing_count": listing_queries.count_listings,
    "listing_schema": listing_queries.listing_columns,
    "listing_null_profile": listing_queries.listing_nulls,
    "price_summary": listing_queries.summarise_prices,
    "premium_listings": listing_queries.premium_rows,
    "premium_room_averages": listing_queries.premium_averages,
    "premium_room_averages_rounded": listing_queries.premium_averages_rounded,
    "capacity_by_price_rating": listing_queries.capacity_per_group,
    "cheapest_best_rated_capacity": listing_queries.cheapest_group,
    "cheapest_best_rated_capacity_priced": listing_queries.cheapest_priced_group,
    "write_price_summary_csv": listing_queries.price_summary_file,
    "write_premium_averages_csv": listing_queries.premium_averages_file,
    "write_capacity_csv": listing_queries.capacity_file,
    "preview_listings": listing_queries.show_listings,
    "select_capacity_columns": listing_queries.capacity_columns,
}
