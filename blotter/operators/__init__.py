"""``DataFrame -> DataFrame`` analyses over the cleaned offence table.

Operators declare plans and leave execution, collection and writing to the
caller, so they compose with ``DataFrame.transform``. Two run Spark jobs
when called, because their result depends on an intermediate one:
``indexing.with_row_index`` (checkpoints the range-partitioned rows) and
``association.frequent_category_sets`` (counts the baskets and fits
FP-growth).
"""
