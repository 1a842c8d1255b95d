"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in slotcast depends on this package. Its operators take and return DataFrames and follow these conventions:

* A document is a row with ``doc_id`` and ``text``. Null text is treated as empty, and null ids sort last.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
* Functions named ``with_...`` preserve all input rows and columns and add new columns. As with
  ``withColumn``, an existing column with the same name is replaced.
"""

from slotcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
