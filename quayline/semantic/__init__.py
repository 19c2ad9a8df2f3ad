"""The semantic layer: governed measures, defined once and evaluated by group, period and audience.

All modules operate on silver order lines. Sales and delivery share the order-line grain, so
measures that use both, such as revenue on late orders, need no join.
"""
