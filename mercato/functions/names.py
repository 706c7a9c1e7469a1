"""Table names derived from CSV file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def table_name_from_file(file_name: Column | str) -> Column:
    """Normalised table name for a ``.csv`` file name.

    The ``.csv`` suffix is dropped and the stem lower-cased; every character outside
    ``a-z``, ``0-9`` and ``_`` becomes ``_``; runs of ``_`` collapse to one and are
    stripped from both ends.  An empty result becomes ``table_data`` and a name that
    starts with a digit gets the prefix ``t_``.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    stem = F.regexp_replace(c, r"\.csv$", "")
    name = F.regexp_replace(F.lower(stem), r"[^a-z0-9_]", "_")
    name = F.regexp_replace(name, r"_+", "_")
    name = F.regexp_replace(name, r"^_+|_+$", "")
    return (F.when(name == "", F.lit("table_data"))
            .when(name.rlike(r"^[0-9]"), F.concat(F.lit("t_"), name))
            .otherwise(name))
