"""General-purpose, table-agnostic DataFrame operators."""
