"""Column expressions: parsing, day spans, exact rounding, labels, text forms.

See :mod:`orderlens.functions.columns`.
"""
