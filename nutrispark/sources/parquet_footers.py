"""What Parquet files say about their columns, read from their footers alone."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# The Python function below runs on executors; shipping it by value means
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Footers read by one task.
_FILES_PER_TASK = 200


def column_ranges(spark: SparkSession, files: list[str], column: str) -> DataFrame:
    """Per file: ``file, low, high, row_count`` of a column's non-null values, as text.

    A column that is not in the files is taken from their folders' names
    (``column=value``). ``low`` and ``high`` are null where no value exists or the
    footer does not tell them.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for file in frame["file"]:
                store, name = fs.FileSystem.from_uri(file)
                with store.open_input_file(name) as source:
                    footer = pq.read_metadata(source)
                folder = file.rpartition(f"/{column}=")[2].partition("/")[0] if f"/{column}=" in file else None
                if folder is not None:
                    known = folder != "__HIVE_DEFAULT_PARTITION__"
                    out.append([file, *[folder if known else None] * 2, footer.num_rows * known])
                    continue
                place = footer.schema.to_arrow_schema().get_field_index(column)
                chunks = [footer.row_group(i).column(place) for i in range(footer.num_row_groups)]
                found = [c.statistics for c in chunks if c.statistics is not None]
                ranged = [s for s in found if s.has_min_max]
                low = str(min(s.min for s in ranged)) if ranged else None
                high = str(max(s.max for s in ranged)) if ranged else None
                out.append([file, low, high, sum(c.num_values for c in chunks) - sum(s.null_count or 0 for s in found)])
            yield pd.DataFrame(out, columns=["file", "low", "high", "row_count"])

    schema = "file string, low string, high string, row_count bigint"
    if not files:
        return spark.createDataFrame([], schema)
    listed = spark.createDataFrame([(f,) for f in files], "file string")
    return listed.repartition(-(-len(files) // _FILES_PER_TASK)).mapInPandas(read, schema)
