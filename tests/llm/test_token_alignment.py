import hashlib
import os
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from memowatch.errors import ModelError
from memowatch.llm import jobs, token_alignment
from memowatch.llm.byte_tokenizers import ByteTokenizer
from memowatch.llm.token_alignment import (
    align_documents,
    encode_both,
    count_token_links,
    build_token_groups,
)
from tests.llm.corpus import make_documents_df

PATH_A, PATH_B = (
    str(Path(os.environ["TOKENIZER_DIR"]) / name) for name in jobs.TOKENIZER_FILES
)
A = Tokenizer.from_file(PATH_A)
B = SentencePieceProcessor(model_file=PATH_B)
PAIR = jobs.default_tokenizers()
A.encode_special_tokens = True
A_BYTES = PAIR.a.spellings.to_pylist()
B_BYTES = PAIR.b.spellings.to_pylist()
ENCODERS = [
    PAIR.encoder(),
    replace(PAIR, a=replace(PAIR.a, ranked_tokens=0), by_word=False).encoder(),
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "　",
    " ",
    "\x85",
    "\x1c",
    "\0",
    "the",
    "é",
    "à",
    "日本",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "12",
    ".",
    "😀",
    "<s>",
    "<|endoftext|>",
    "<0x41>",
    "—",
    "ing",
    "́",
]


def encode_token_ids(text: str | None) -> tuple[list[int], list[int]]:
    """Encode the whole text with both tokenizers, returning empty lists if it is empty or does not round-trip."""
    a_ids = A.encode(f" {text or ''}", add_special_tokens=False).ids
    b_ids = B.encode(text or "")
    decoded = {
        b"".join(A_BYTES[id_] for id_ in a_ids),
        b"".join(B_BYTES[id_] for id_ in b_ids),
    }
    return (a_ids, b_ids) if text and decoded == {f" {text}".encode()} else ([], [])


def compute_alignment_groups(text: str | None) -> list[tuple]:
    a_ids, b_ids = encode_token_ids(text)
    a_ends = {
        end: n
        for n, end in enumerate(
            accumulate((len(A_BYTES[id_]) for id_ in a_ids), initial=0)
        )
    }
    b_ends = {
        end: n
        for n, end in enumerate(
            accumulate((len(B_BYTES[id_]) for id_ in b_ids), initial=0)
        )
    }
    return [
        (
            start,
            end,
            a_ids[a_ends[start] : a_ends[end]],
            b_ids[b_ends[start] : b_ends[end]],
        )
        for start, end in pairwise(sorted(a_ends.keys() & b_ends.keys()))
    ]


def align_brute_force(rows: list[tuple]) -> Counter:
    doc_groups = [
        (row[0], [group[2:] for group in compute_alignment_groups(row[1])])
        for row in rows
    ]
    counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    result = Counter()
    for doc_id, groups in doc_groups:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(counts[a[-1], b[-1]] == max_counts[b[-1]] for a, b in groups)
        count_sum = sum(counts[a[-1], b[-1]] for a, b in groups)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        result[
            doc_id, *token_counts, len(groups), len(groups), n_best, count_sum, digest
        ] += 1
    return result


def test_job_matches_brute_force(spark, corpus, documents):
    assert Counter(
        map(tuple, jobs.tokenizer_alignment(spark, corpus).collect())
    ) == align_brute_force(documents)


def test_token_bytes_match_native_decoders():
    assert all(
        A_BYTES[id_].decode(errors="replace") == A.decode([id_])
        for id_ in range(50_256)
    )
    assert all(
        B_BYTES[id_].decode(errors="replace") == B.decode([100, id_])[1:]
        for id_ in range(3, len(B))
    )
    assert PAIR.a.ranked_tokens == 50_256
    assert PAIR.by_word and B_BYTES[PAIR.same_bytes[A.token_to_id("Ġthe")]] == b" the"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    expected = [
        [id_ for text in texts for id_ in encode_token_ids(text)[side]]
        for side in (0, 1)
    ]
    for encode in ENCODERS:
        a_packed, b_packed = encode(pa.array(texts))
        assert [
            PAIR.a.unpack(a_packed)[0].tolist(),
            PAIR.b.unpack(b_packed)[0].tolist(),
        ] == expected


def test_groups_are_byte_spans_and_unencodable_texts_have_no_groups(spark):
    rows = [
        (1, "naïve  😀 tokenisation\n"),
        (2, "a ▁ b"),
        (3, None),
        (4, ""),
        *[(None, " <s>")] * 2,
    ]
    encoded_df = encode_both(
        make_documents_df(spark, rows, clashing="a_ids groups start"), PAIR
    )
    expected = [
        (doc_id, i, *group)
        for doc_id, text in rows
        for i, group in enumerate(compute_alignment_groups(text))
    ]
    assert sorted(
        map(tuple, build_token_groups(encoded_df, PAIR).collect()), key=str
    ) == sorted(expected, key=str)
    assert {row[0] for row in expected} == {1, None}

    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, concat('caf', string(X'E9')) AS text"
    )
    assert encode_both(invalid_utf8_df, PAIR).collect() == [(1, b"", b"")]


def test_map_side_aggregation_emits_pairs_only_for_irregular_links():
    packed = ENCODERS[0](pa.array(["the cat and the antidisestablishment 2024"]))
    batch = pa.record_batch([[1], *packed], ["doc_id", "a_ids", "b_ids"])
    (link_counts,) = next(
        token_alignment._count_partition_links(iter([batch]), PAIR)
    ).to_pylist()
    assert (
        len(link_counts["one_to_one"]) == len(A_BYTES)
        and link_counts["one_to_one"][A.token_to_id("Ġthe")] == 2
    )
    assert link_counts["irregular"] and all(
        A_BYTES[p["a_id"]] != B_BYTES[p["b_id"]] for p in link_counts["irregular"]
    )


def test_tied_pairs_are_all_best_and_unseen_pairs_have_zero_count(spark):
    counts_df = count_token_links(
        encode_both(make_documents_df(spark, [(1, "14 24 24 34 34")]), PAIR), PAIR
    )
    assert {
        A_BYTES[row.a_id]: (row.links, row.is_best) for row in counts_df.collect()
    } == {
        b" 14": (1, False),
        b" 24": (2, True),
        b" 34": (2, True),
    }
    held_out_df = encode_both(make_documents_df(spark, [(2, "the 24 14 55")]), PAIR)
    assert align_documents(held_out_df, counts_df, PAIR).select(
        "n_links", "n_best", "count_sum"
    ).collect() == [(4, 1, 3)]


def test_rejects_non_byte_level_tokenizer(tmp_path):
    Tokenizer(models.WordLevel({"日本": 0}, "日本")).save(str(tmp_path / "words.json"))
    with pytest.raises(ModelError, match="words.json"):
        ByteTokenizer.load(tmp_path / "words.json")
