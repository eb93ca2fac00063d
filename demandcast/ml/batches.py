"""Convert Arrow batches to NumPy matrices. Nulls become NaN."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


def columns_to_matrix(
    batch: pa.RecordBatch | pa.Table, column_names: Iterable[str]
) -> np.ndarray:
    """Stack the named columns into a matrix."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in column_names]
    )


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def struct_to_dict(struct: pa.StructScalar) -> dict:
    """Convert a struct to a dict of Python values. Float lists are converted in bulk, not per element."""

    def convert(value: pa.Scalar) -> object:
        if (
            value.is_valid
            and pa.types.is_list(value.type)
            and pa.types.is_floating(value.type.value_type)
        ):
            return value.values.to_numpy(zero_copy_only=False).tolist()
        return value.as_py()

    return {name: convert(value) for name, value in struct.items()}
