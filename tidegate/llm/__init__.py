"""Operators that prepare text corpora for training language models.

All operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``, and
follow the rules below. See each operator's docstring for additional behavior.

- Null text is treated as an empty string, and text is never truncated.
- Every input row gets a result, even if its id is null or duplicated. Null ids sort last.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. When they are passed through, a result column overwrites
  any input column of the same name.
- Words, lines and shingles are compared by 64-bit hashes.
"""
