"""Text corpus preprocessing for language-model training.

Nothing else in the library depends on this package. ``jobs`` applies each operator to its table.
"""

from arrears.operators.parallel import pickle_module_by_value

pickle_module_by_value(__name__)
