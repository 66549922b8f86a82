-- The active model version, the one trained last if there are several.
SELECT version, model_file_path, scaler_file_path, precision_score, recall_score, f1_score, training_date
FROM model_versions WHERE is_active
ORDER BY training_date DESC, version DESC, model_file_path DESC, scaler_file_path DESC LIMIT 1
