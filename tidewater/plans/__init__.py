"""Domain pipelines: each turns landing DataFrames into one activity table or report."""
