"""shelfmap: which shop categories is a search query about?

A PySpark library that turns an app's search log and its shop catalogue into
query-to-category profiles: decayed click scores, a three-level category
roll-up, entropy grading, JSON documents for a key-value serving table, term
dictionaries, brand profiles, traffic reports and streaming variants.
"""

__version__ = "0.1.0"
