"""Text corpus preprocessing for LLM training: extract, filter, deduplicate, tokenize and pack.

Operators take DataFrames and read only the columns they need, so extra input columns never collide with output
columns. `reelkin.llm.queries` applies each operator to a directory of tables.
"""
