"""Reusable DataFrame operators: cleaning, per-user profiles, quality checks,
fitted encoders, stratified sampling and SMOTE, MLlib models, ranking metrics."""
