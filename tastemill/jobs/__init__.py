"""End-to-end jobs that read inputs and write outputs.

An input is a DataFrame, or a path to a table or text files (see `sources.inputs`). Each job
validates its arguments before reading any data, overwrites its previous output, and returns its
result. Output paths that overlap an input path are rejected.
"""
