"""Text corpus preparation for model training: cleaning, deduplication, mixing, search and tokenisation.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Annotating operators return one row per input row and preserve all input columns. An input column with the same
  name as an output column is overwritten; no other name collisions are possible.
* Ids may be duplicated or null. Identical rows get identical annotations.
* Empty input produces an empty result with the usual schema.
"""
