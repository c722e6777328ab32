"""Spark pipelines that turn raw ice hockey API responses into keyed tables, reports and models."""

__version__ = "0.1.0"
