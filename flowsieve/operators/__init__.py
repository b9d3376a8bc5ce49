"""DataFrame-to-DataFrame transformations.

Flow operators expect a free-text ``label``, a timezone-naive ``timestamp`` and, when sampling or
pairing rows, a unique ``row_id``. Use ``cleaning.normalize_columns`` to map other column names to
these.
"""
