"""Pipelines built from the operators: daily stages, whole-history runs and named jobs."""
