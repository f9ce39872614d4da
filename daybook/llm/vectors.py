"""Reading vector columns inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null and all of its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(odd, F.lit(True))


def matrix(column: pa.Array, dimensions: int, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of number lists as rows, short ones filled up with zeros."""
    lengths, values = np.asarray(column.value_lengths()), np.asarray(column.flatten()).astype(kind)
    if (lengths == dimensions).all():
        return values.reshape(len(column), dimensions)
    rows = np.zeros((len(column), dimensions), kind)
    rows[np.arange(dimensions) < lengths[:, None]] = values
    return rows
