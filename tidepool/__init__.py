"""tidepool: social-activity, link-graph, word-graph, matrix and sparse-learning
jobs written as Spark DataFrame plans.

Subpackages:
  sources    readers that turn raw landed tables and files into typed rows
  functions  Column-expression helpers (parsing, tokenizing, seeded hashes)
  operators  DataFrame -> DataFrame operators (graphs, windows, ordering, algebra)
  streaming  Structured Streaming runners and sinks
  plans      whole named jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
