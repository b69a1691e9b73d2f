"""``DataFrame -> DataFrame`` operators.

Conventions: timestamps are in the ``timestamp_ntz`` column ``local_ts``; ``by`` lists the grouping columns, and
rows with a null key belong to no group; missing values are null, not NaN.
"""
