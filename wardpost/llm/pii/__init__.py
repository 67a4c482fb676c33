"""Replace PII in text with realistic surrogates, using only built-in Spark functions.

`detection` finds the mentions, `surrogates` generates a distinct surrogate for each entity, and
`replacement` substitutes them into the documents.
"""
