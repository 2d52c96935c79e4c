"""Tests that compare each report with an independent reference implementation on the full sample datasets."""
