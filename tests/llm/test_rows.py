import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.arrays import NON_SPACE, TokenizedTexts, merge_intervals
from tallyhouse.llm.rows import SLICE_BYTES, annotate, text_of, wrapped


def test_annotate_preserves_arbitrary_columns_and_limits_batch_size(spark):
    input_df = spark.range(0, 40, 1, 1).selectExpr(
        "id",
        f"repeat('x', {SLICE_BYTES // 4}) AS text",
        "timestamp'2020-01-01 10:00:00.000001' AS row",
        "map(id, array(1.50, NULL)) AS `a.b`",
        "if(id > 1, named_struct('at', timestamp_ntz'1500-01-01', 'raw', X'00ff'), NULL) AS `tick``ed`",
        "'replaced' AS SIZE",
    )
    result = annotate(
        wrapped(input_df, text_of("text")),
        lambda batch: {"size": [len(batch)] * len(batch)},
        "size int",
    )
    assert (
        result.collect() == input_df.drop("SIZE").selectExpr("*", "4 AS size").collect()
    )


@given(
    st.lists(
        st.lists(
            st.sampled_from([b" ", b"\n", b"a", b"A", b"\0", b"abcdefgh", b"\xc3"])
        ).map(b"".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(texts, NON_SPACE)
    expected = [text.lower().split() for text in texts]
    words = sum(expected, [])
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_merges_overlapping_and_adjacent_intervals():
    starts, ends = merge_intervals(np.array([9, 0, 2, 5]), np.array([10, 5, 3, 8]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [8, 10])
