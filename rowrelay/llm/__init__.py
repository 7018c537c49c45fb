"""Text corpus preparation for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. See `README.md` in this directory for a guide.
"""

from rowrelay.session import pickle_module_by_value

pickle_module_by_value(__name__)
