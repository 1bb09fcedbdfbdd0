"""Registry of all jobs by name, for the CLI and schedulers."""

from kinetrace.plans import (
    ablation,
    catalog,
    classifiers,
    cleaning,
    comparison,
    curves,
    estimates,
    evaluation,
    features,
    fingerprints,
    identification,
    ingest,
    maintenance,
    profiles,
    rules,
    sessions,
    staged_study,
    training,
    training_sets,
)
from kinetrace.streaming import recordings, summaries

_JOBS = (
    catalog.catalog_corpus_files,
    catalog.corpus_coverage,
    catalog.recording_quality_audit,
    ingest.ingest_movement_csv,
    ingest.ingest_traffic_csv,
    ingest.validate_uploads,
    ingest.infer_upload_schemas,
    ingest.summarise_extra_columns,
    ingest.build_feature_tables,
    features.movement_signals,
    features.traffic_signals,
    features.build_movement_features,
    features.build_traffic_features,
    features.bucket_category_modes,
    features.bucket_category_counts,
    maintenance.upsert_uploaded_recordings,
    maintenance.merge_late_packets,
    maintenance.resume_feature_build,
    profiles.constant_columns_report,
    profiles.missing_values_report,
    profiles.column_alignment_report,
    profiles.subject_label_audit,
    profiles.slow_fast_feature_shift,
    profiles.feature_correlations,
    cleaning.clean_movement_stats,
    cleaning.clean_traffic_stats,
    cleaning.preprocess_stat_tables,
    training_sets.movement_training_sets,
    training_sets.traffic_training_sets,
    training_sets.split_shapes,
    training_sets.scale_on_train_only,
    training_sets.feature_separability,
    training_sets.link_subjects_across_games,
    classifiers.classify_kernel_svm,
    classifiers.classify_extra_trees,
    classifiers.classify_linear_discriminant,
    classifiers.classify_decision_tree,
    classifiers.classify_nearest_neighbours,
    classifiers.classify_random_forest,
    classifiers.classify_neural_network,
    classifiers.classify_boosted_stumps,
    classifiers.classify_gaussian_bayes,
    classifiers.classify_quadratic_discriminant,
    classifiers.classify_logistic_regression,
    classifiers.classify_gradient_boosting,
    classifiers.classify_bernoulli_bayes,
    evaluation.classification_metrics,
    evaluation.confusion_matrices,
    evaluation.per_subject_scores,
    evaluation.minute_vote_identification,
    evaluation.top_feature_importances,
    evaluation.cross_validate_by_minute,
    evaluation.identification_by_rank,
    rules.decision_tree_rules,
    comparison.compare_movement_classifiers,
    comparison.compare_traffic_classifiers,
    comparison.compare_without_height,
    comparison.select_best_model,
    training.train_from_cleaned_tables,
    curves.movement_duration_curve,
    curves.traffic_duration_curve,
    curves.movement_cohort_curve,
    curves.traffic_cohort_curve,
    curves.bucket_width_sweep,
    curves.observation_time_curve,
    ablation.channel_ablation,
    ablation.greedy_channel_removal,
    staged_study.identify_from_raw_movement,
    staged_study.identify_from_raw_traffic,
    identification.identify_new_recordings,
    identification.identify_uploaded_recordings,
    sessions.join_motion_and_traffic,
    sessions.compare_modalities,
    fingerprints.movement_fingerprints,
    estimates.approx_bucket_quartiles,
    estimates.approx_subject_pose_quartiles,
    estimates.approx_column_variability,
    estimates.approx_nearest_buckets,
    recordings.stream_traffic_buckets,
    recordings.stream_traffic_signals,
    recordings.stream_movement_features,
    recordings.stream_upload_ingest,
    summaries.stream_column_profile,
    summaries.stream_subject_enrolment,
    summaries.stream_identification,
)

JOBS = {job.__name__: job for job in _JOBS}
