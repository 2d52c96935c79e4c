"""Executor-side helpers for PDF I/O, page rendering, OCR and model calls."""
