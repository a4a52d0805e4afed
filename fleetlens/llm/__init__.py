"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, ids are integers, null text is treated as empty, empty input produces
empty output, and an added column overwrites any input column with the same name.
"""

from fleetlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
