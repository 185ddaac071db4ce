import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import digest_array
from daybook.llm.digest_array import DigestArray
from daybook.llm.expressions import prefix_scan
from daybook.llm.words import TokenisedTexts
from tests.llm.support import split

TEXT_LISTS = st.lists(st.none() | st.text("aB é😀\n\u00a0", max_size=16), max_size=6)


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_words_and_character_spans_match_reference_split(texts):
    tokenised = TokenisedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    assert tokenised.strings().to_pylist() == [
        word for text in texts for word in split(text)
    ]
    for index, text in enumerate(texts):
        expected_spans = [
            list(match.span()) for match in re.finditer("[^ \n]+", text or "")
        ]
        word_ranges = np.column_stack(
            [np.arange(len(expected_spans)), np.arange(len(expected_spans)) + 1]
        )
        assert tokenised.character_spans(index, word_ranges).tolist() == expected_spans


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_window_hashes_are_equal_iff_windows_are_equal(texts):
    hashes, counts = TokenisedTexts(pa.array(texts, pa.string())).windows(3)
    windows_per_text = [
        [tuple(w[i : i + 3]) for i in range(max(len(w) - 2, bool(w)))]
        for w in map(split, texts)
    ]
    all_windows = [window for windows in windows_per_text for window in windows]
    assert counts.tolist() == [len(windows) for windows in windows_per_text]
    assert (
        len(set(zip(all_windows, hashes))) == len(set(all_windows)) == len(set(hashes))
    )


def test_digest_array_resolves_hash_collisions_by_key(monkeypatch):
    def hash_by_length(strings):
        return np.array([len(value) for value in strings.to_pylist()], np.int64)

    monkeypatch.setattr(digest_array, "digests", hash_by_length)
    array = DigestArray(
        DigestArray.build(
            pa.table({"key": ["bb", "a", "cc", "dd"], "value": [1, 2, 3, 4]})
        )
    )
    lookup_keys = pa.array(["dd", "zz", "a", "long", "cc"])
    row_indices = array.find(lookup_keys, hash_by_length(lookup_keys))
    assert [
        array.rows["value"][index].as_py() if index >= 0 else None
        for index in row_indices
    ] == [4, None, 2, None, 3]


def test_prefix_scan_accumulates_across_block_boundaries(spark):
    for count in (0, 1, 128, 300):
        array_expr = f"slice(sequence(1, 300), 1, {count})"
        assert spark.sql(f"SELECT {prefix_scan(array_expr)}").first()[0] == [
            n * (n + 1) // 2 for n in range(count + 1)
        ]
