"""Apply Python functions to columns in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_SLICE_SIZE = 2**20


def iter_slices(values: pa.Array, size: int = _SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of strings or lists with at most ``size`` bytes or elements, plus one value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    ends = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for start, stop in pairwise([*starts, len(values)]):
        yield values[start:stop]


def utf8_bytes(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")


def map_text_batches(
    batch_fn: Callable[[list[bytes]], list], text_column: str, result_type: str
) -> Column:
    """Apply ``batch_fn`` to a text column in batches of about one megabyte.

    :param batch_fn: returns one value per text, using tuples for struct results.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(batch_fn(texts.to_pylist()), arrow_type)

    return process_batches(utf8_bytes(text_column))
