"""Batch jobs that read an input directory and publish tables and models to an output directory."""
