"""Every job of the library by name, for the command line and for tests.

Each job is a function of (spark, tables_dir) that reads the Parquet tables it
needs from ``tables_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from quarry.plans import (alarms, cards, chat, code, detection, documents, email, embeddings, fare, graph, images, movies, profiles,
                          quakes, recordings, retrieval, spam_search, taxi, voices, wake, weather, workflow)
from quarry.streaming import dialogue
from quarry.streaming import jobs as streams

JOBS = {
    "taxi_training_set": taxi.taxi_training_set,
    "taxi_hash_sample": taxi.taxi_hash_sample,
    "taxi_csv_export": taxi.taxi_csv_export,
    "taxi_validation_report": taxi.taxi_validation_report,
    "taxi_describe": taxi.taxi_describe,
    "taxi_approx_quantiles": taxi.taxi_approx_quantiles,
    "taxi_longest_trips_per_day": taxi.taxi_longest_trips_per_day,
    "taxi_weekday_crosstab": taxi.taxi_weekday_crosstab,
    "taxi_polynomial_features": taxi.taxi_polynomial_features,
    "fare_ridge_validation_curve": fare.fare_ridge_validation_curve,
    "fare_learning_curve": fare.fare_learning_curve,
    "fare_cost_and_gradient": fare.fare_cost_and_gradient,
    "fare_gradient_descent": fare.fare_gradient_descent,
    "fare_model_rmse": fare.fare_model_rmse,
    "fare_tree_models": fare.fare_tree_models,
    "fare_cross_validate": fare.fare_cross_validate,
    "taxi_transform_stream": streams.taxi_transform_stream,
    "quake_catalog_upsert_stream": streams.quake_catalog_upsert_stream,
    "movie_rating_stream_stats": streams.movie_rating_stream_stats,
    "wake_debounce_stream": streams.wake_debounce_stream,
    "dialogue_slot_tracking": dialogue.dialogue_slot_tracking,
    "quake_feed_markers": quakes.quake_feed_markers,
    "quake_magnitude_bands": quakes.quake_magnitude_bands,
    "java_package_counts": code.java_package_counts,
    "java_package_usage_all": code.java_package_usage_all,
    "code_grep": code.code_grep,
    "card_segmentation": cards.card_segmentation,
    "card_auto_impute": cards.card_auto_impute,
    "card_correlation_matrix": cards.card_correlation_matrix,
    "card_prune_correlated": cards.card_prune_correlated,
    "card_standardize": cards.card_standardize,
    "card_kmeans_elbow": cards.card_kmeans_elbow,
    "card_pca": cards.card_pca,
    "card_gaussian_density": cards.card_gaussian_density,
    "card_kernel_pca": cards.card_kernel_pca,
    "card_agglomerative": cards.card_agglomerative,
    "card_isomap": cards.card_isomap,
    "movie_recommendations": movies.movie_recommendations,
    "ratings_centered": movies.ratings_centered,
    "movie_neighbor_predict": movies.movie_neighbor_predict,
    "rating_value_counts": movies.rating_value_counts,
    "movie_popularity_share": movies.movie_popularity_share,
    "movie_rating_stats": movies.movie_rating_stats,
    "movie_distinct_raters_approx": movies.movie_distinct_raters_approx,
    "ratings_user_holdout": movies.ratings_user_holdout,
    "weather_lag_features": weather.weather_lag_features,
    "weather_rolling_stats": weather.weather_rolling_stats,
    "weather_temp_difference": weather.weather_temp_difference,
    "weather_time_split": weather.weather_time_split,
    "weather_sliding_windows": weather.weather_sliding_windows,
    "weather_seasonal_decompose": weather.weather_seasonal_decompose,
    "weather_autocorrelation": weather.weather_autocorrelation,
    "pollution_supervised_frames": weather.pollution_supervised_frames,
    "pollution_forecast": weather.pollution_forecast,
    "pollution_walk_forward": weather.pollution_walk_forward,
    "pollution_arima_forecast": weather.pollution_arima_forecast,
    "spam_classifier": email.spam_classifier,
    "email_mask_entities": email.email_mask_entities,
    "email_tokens": email.email_tokens,
    "email_vocabulary": email.email_vocabulary,
    "email_word_presence": email.email_word_presence,
    "email_tfidf": email.email_tfidf,
    "email_stylometry": email.email_stylometry,
    "email_split": email.email_split,
    "email_balance_classes": email.email_balance_classes,
    "email_exclusive_terms": email.email_exclusive_terms,
    "spam_model_report": email.spam_model_report,
    "email_word_vectors": email.email_word_vectors,
    "spam_model_compare": email.spam_model_compare,
    "graph_vertices_with_defaults": graph.graph_vertices_with_defaults,
    "graph_in_degrees": graph.graph_in_degrees,
    "graph_triplets": graph.graph_triplets,
    "graph_connected_components": graph.graph_connected_components,
    "graph_pagerank": graph.graph_pagerank,
    "graph_older_followers": graph.graph_older_followers,
    "graph_shortest_paths": graph.graph_shortest_paths,
    "graph_top_followed": graph.graph_top_followed,
    "graph_relation_counts": graph.graph_relation_counts,
    "workflow_patch": workflow.workflow_patch,
    "workflow_tasks": workflow.workflow_tasks,
    "detection_filter_boxes": detection.detection_filter_boxes,
    "detection_iou_pairs": detection.detection_iou_pairs,
    "detection_nms": detection.detection_nms,
    "camera_screen_time": detection.camera_screen_time,
    "wake_labels": wake.wake_labels,
    "wake_threshold_select": wake.wake_threshold_select,
    "document_word_blocks": documents.document_word_blocks,
    "document_chunks": documents.document_chunks,
    "document_clean_text": documents.document_clean_text,
    "document_quality_classifier": documents.document_quality_classifier,
    "retrieval_answer_context": documents.retrieval_answer_context,
    "page_text": documents.page_text,
    "page_url_parts": documents.page_url_parts,
    "conversation_training_pairs": documents.conversation_training_pairs,
    "embedding_knn": embeddings.embedding_knn,
    "embedding_mmr": embeddings.embedding_mmr,
    "embedding_knn_classifier": embeddings.embedding_knn_classifier,
    "embedding_class_moments": embeddings.embedding_class_moments,
    "embedding_uniform_quantize": embeddings.embedding_uniform_quantize,
    "embedding_classifier_compare": embeddings.embedding_classifier_compare,
    "frozen_encoder_head": embeddings.frozen_encoder_head,
    "retrieval_expert_answers": retrieval.retrieval_expert_answers,
    "spam_svm_search": spam_search.spam_svm_search,
    "pollution_alarm_ensembles": alarms.pollution_alarm_ensembles,
    "chat_slot_values": chat.chat_slot_values,
    "chat_birth_periods": chat.chat_birth_periods,
    "document_token_sequences": documents.document_token_sequences,
    "weather_seasonal_curve": weather.weather_seasonal_curve,
    "image_palette_compress": images.image_palette_compress,
    "image_training_set": images.image_training_set,
    "image_class_axes": images.image_class_axes,
    "image_line_features": images.image_line_features,
    "image_student_model": images.image_student_model,
    "image_batch_prepare": images.image_batch_prepare,
    "model_batch_score": images.model_batch_score,
    "recording_profile": recordings.recording_profile,
    "recording_command_model": recordings.recording_command_model,
    "recording_speaker_check": voices.recording_speaker_check,
    "audio_clip_features": recordings.audio_clip_features,
    "taxi_pickup_areas": taxi.taxi_pickup_areas,
    "raw_tables_profile": profiles.raw_tables_profile,
}
