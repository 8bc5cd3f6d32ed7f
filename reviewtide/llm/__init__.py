"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Document operators expect an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
null text is treated as empty, and words are delimited by ASCII whitespace.
"""
