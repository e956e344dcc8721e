import numpy as np
import pytest

from gigsheet.llm.token_counts import count_tokens, list_token_files
from tests.llm.samples import with_colliding_columns
from tests.support.compare import assert_same_rows

EOS_TOKEN_ID = 0x0100
FILES = {
    "random": np.random.default_rng(0).choice([EOS_TOKEN_ID, 0, 1, 2, 3], 3000).tolist()
    + [EOS_TOKEN_ID],
    "long document": [5] * 2500 + [EOS_TOKEN_ID, 6, EOS_TOKEN_ID],
    "empty documents": [EOS_TOKEN_ID] * 70,
    "cut off": [5, EOS_TOKEN_ID, 6, 7],
    "never ends": [5] * 64,
    # These ids look like the EOS token when read from an odd byte offset.
    "misaligned": [1, 1, 1, EOS_TOKEN_ID],
    "empty": [],
}


def brute_force(name, ids):
    ends = [i for i, token in enumerate(ids) if token == EOS_TOKEN_ID]
    ends += [len(ids)] if ids and ids[-1] != EOS_TOKEN_ID else []
    for doc_idx, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
        yield name, doc_idx, prev_end + 1, end - prev_end - 1, end < len(ids)


@pytest.mark.parametrize(
    ("id_bytes", "block_ids"), [(2, 1), (2, 32), (4, 7), (2, 1 << 22)]
)
def test_counts_are_independent_of_block_size(spark, tmp_path, id_bytes, block_ids):
    for name, ids in FILES.items():
        trailing_byte = b"\x01" if name == "cut off" else b""
        (tmp_path / f"{name}.bin").write_bytes(
            np.array(ids, f"<u{id_bytes}").tobytes() + trailing_byte
        )
    files_df = list_token_files(spark, str(tmp_path))
    nulls_df = spark.createDataFrame(
        [(None, 8), ("nowhere", None)], "path string, n_bytes long"
    )
    input_df = with_colliding_columns(files_df.union(files_df).union(nulls_df))
    counts = count_tokens(
        input_df, EOS_TOKEN_ID, id_bytes=id_bytes, block_ids=block_ids
    ).collect()
    actual = [
        (row.path.rpartition("/")[2].removesuffix(".bin"), *row[1:]) for row in counts
    ]
    assert_same_rows(
        actual, [row for item in FILES.items() for row in brute_force(*item)]
    )


def test_empty_directory(spark, tmp_path):
    assert (
        count_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID).collect()
        == []
    )
