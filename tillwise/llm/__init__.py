"""Text preprocessing for language model training: filtering, scoring, deduplication, mixing, packing and sharding.

Operators take a *corpus*: a DataFrame with an integer `doc_id` and a string `text`. They share these conventions:

- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
- A null `text` has no words. A null `doc_id` sorts last.
- IDs need not be unique, and duplicate rows are allowed.
- Extra columns never affect results, regardless of name. Output columns overwrite input columns of the same name.
- An empty corpus produces an empty result.

Nothing else in the library imports this package.
"""
