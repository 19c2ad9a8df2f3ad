"""Datasets for the nine pages of the executive report.

Each function takes silver order lines with slicers and row-level security already applied.
``per`` lists additional grouping columns: the whole visual is computed separately for each group
in a single pass. The report pack uses it to group by audience.
"""
