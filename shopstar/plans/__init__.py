"""Composite jobs: cleaning pipelines, the star load, audits and publication."""
