"""Pipelines that orchestrate the jobs of a scheduled run."""
