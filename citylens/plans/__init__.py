"""Batch jobs that orchestrate the source, model and analytics layers and publish the results to a warehouse."""
