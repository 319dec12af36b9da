"""Arrow-to-NumPy column conversion."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(
    column: pa.Array | pa.ChunkedArray,
) -> np.ndarray | pa.Array | pa.ChunkedArray:
    """Convert an Arrow column to a NumPy array.

    Equal-length lists become a 2D array. Columns containing lists of structs are returned as is.
    """
    if pa.types.is_list(column.type):
        if pa.types.is_struct(column.type.value_type):
            return column
        return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)
    return np.asarray(column)
