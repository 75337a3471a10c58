"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Each module provides one DataFrame operator
and a ``(spark, data_dir)`` query that applies it to a whole table.
"""

from rackpulse.operators.shipping import register_module_by_value

register_module_by_value(__name__)
