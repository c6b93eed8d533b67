"""LLM corpus preparation: filtering, deduplication, tokenization and vector search.

Row-level operators preserve input columns and add their output columns, overwriting any with the
same name. Other operators read only the specified columns. All operators accept extra columns of
any name.
"""
