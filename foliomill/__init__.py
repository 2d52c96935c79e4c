"""Spark jobs that turn folders of PDF files into tables of pages, people and sections."""
