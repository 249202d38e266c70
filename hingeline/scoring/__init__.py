"""Scoring with models that are stored as tables: linear models, forests and kernel machines."""
