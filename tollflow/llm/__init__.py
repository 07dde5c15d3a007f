"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents, with an integer ``doc_id`` and a ``text`` column. They
handle edge cases consistently:

* Null text is treated as an empty string, and long text is never truncated.
* Rows with a null id are dropped, since no result could reference them.
* Rows are deduplicated by id. If their texts differ, the lexicographically greatest is kept.
* Extra columns are ignored, regardless of name. Filters pass them through unchanged.
* Empty input produces an empty result with the same output schema.

Nothing else in the library imports this package.
"""
