"""Spark ML models trained on stored extractions and labelled name pairs."""
