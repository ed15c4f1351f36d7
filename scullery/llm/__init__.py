"""Turn a web corpus into training data: filter, deduplicate, decontaminate and pack it.

Operators take a DataFrame with a ``text`` column and, where document identity matters, an
integer ``doc_id``. Most add one column, named by ``output``, and pass all others through. Nothing
else in the library depends on this package.
"""

from scullery.session import register_pickle_by_value

register_pickle_by_value(__name__)
