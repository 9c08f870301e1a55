"""Jobs that prepare training text: deduplication, filtering, search, mixing and tokenising.

Nothing else in the library imports this package.
"""
