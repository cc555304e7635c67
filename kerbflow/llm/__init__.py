"""Text corpus preprocessing for language-model training.

Operators read a DataFrame's ``doc_id`` and ``text``; other input columns never collide with their
internal columns. Unless documented otherwise, null text is treated as empty, each input row yields
one output row (including duplicates and null ids), and empty input yields an empty result.

Nothing else in kerbflow imports this package.
"""

import sys

from kerbflow.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
