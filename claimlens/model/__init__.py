"""Anomaly model: stratified split, standard scaler, distributed isolation forest, evaluation."""
