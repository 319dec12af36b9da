"""Spark jobs and operators for rating logs, labelled measurements and text corpora."""

__version__ = "0.2.0"
