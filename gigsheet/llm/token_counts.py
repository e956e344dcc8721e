"""Counts the tokens of each document in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator id terminating each document.
Files are split into blocks that are scanned for separators independently. A prefix scan over the
block summaries then gives each block the number of preceding documents and the end offset of the
last one, so a document can span any number of blocks and large files are read in parallel.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from gigsheet.llm.arrays import Batches, stack_rows
from gigsheet.llm.files import open_for_reading
from gigsheet.operators.ordered import OrderedGroups, last_before, sum_before
from gigsheet.sources.scratch import materialize

_BLOCKS_PER_TASK = 32


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list matching files as ``(path, n_bytes)`` without reading their contents."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path", col("length").alias("n_bytes"))


def _scan_blocks(id_type: np.dtype, separator: int, batches: Batches) -> Batches:
    """Compute ``ends``, the exclusive end offsets in the file of documents ending in each block."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            n_bytes = block["n_ids"] * id_type.itemsize
            with open_for_reading(block["path"]) as file:
                content = file.read_at(n_bytes, block["first"] * id_type.itemsize)
            if len(content) < n_bytes:
                raise ValueError(f"{block['path']} is shorter than it was listed")
            is_end = np.frombuffer(content, id_type) == separator
            is_truncated = block["is_last"] and not is_end[-1]
            is_end[-1] |= is_truncated
            ends = block["first"] + np.flatnonzero(is_end) + 1
            summary = batch.slice(row_index, 1).select(["path", "first"])
            summary = summary.append_column(
                "is_cut_off", pa.array([bool(is_truncated)])
            )
            yield summary.append_column("ends", stack_rows([ends]))


def count_tokens(
    files: DataFrame, separator: int, *, id_bytes: int = 2, block_ids: int = 1 << 22
) -> DataFrame:
    """Return ``(path, doc_number, start, n_tokens, is_complete)`` for each document in the files.

    ``files`` has ``(path, n_bytes)`` rows; other columns are ignored. ``doc_number`` and ``start``
    are the zero-based document index and token offset within a file. ``n_tokens`` excludes the
    separator, so consecutive separators produce an empty document. Ids after a file's last
    separator form an incomplete document, and a trailing partial id is ignored. Documents can be
    of any length.

    Paths are deduplicated. Empty files, rows with nulls and an empty input produce no rows.
    """
    n_ids = col("n_ids")
    block_start = col("first")
    file_sizes = files.groupBy("path").agg(
        expr(f"max(n_bytes) div {id_bytes:d}").alias("n_ids")
    )
    blocks = (
        file_sizes.filter("path IS NOT NULL AND n_ids > 0")
        .withColumn("first", explode(sequence(lit(0), n_ids - 1, lit(block_ids))))
        .withColumn("is_last", block_start + block_ids >= n_ids)
        .withColumn("n_ids", least(n_ids - block_start, lit(block_ids)))
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    summaries = materialize(
        blocks.repartition(
            max(parallelism, blocks.count() // _BLOCKS_PER_TASK)
        ).mapInArrow(
            partial(_scan_blocks, np.dtype(f"<u{id_bytes}"), separator),
            "path string, first long, is_cut_off boolean, ends array<long>",
        )
    )
    with_offsets = OrderedGroups(summaries, ["path"], ["first"], slice_rows=1024).scan(
        summaries,
        n_before=sum_before(size("ends")),
        open_since=last_before(try_element_at("ends", lit(-1))),
    )

    def build_document_struct(end: Column, i: Column) -> Column:
        start = coalesce(get("ends", i - 1), "open_since", lit(0))
        is_complete = ~col("is_cut_off") | (i < size("ends") - 1)
        return struct(
            (col("n_before") + i).alias("doc_number"),
            start.alias("start"),
            (end - start - is_complete.cast("int")).alias("n_tokens"),
            is_complete.alias("is_complete"),
        )

    return with_offsets.select("path", inline(transform("ends", build_document_struct)))
