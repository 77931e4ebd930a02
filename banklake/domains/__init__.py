"""The bank's business rules as DataFrame transformations, with one module per domain.

These modules perform no table I/O: ``plans`` composes them for ad-hoc queries and ``jobs`` for
the stored layers. Code values such as statuses and clusters are the bank's own Portuguese codes
and are defined as constants at the top of each module.
"""
