"""Operators that prepare a text corpus for training language models.

They take DataFrames of documents with the columns `doc_id` and `text`, and where needed `lang` and `source`.
`tieout.llm.queries` applies each of them to a directory of tables. Nothing else in the library depends on this package.
"""
