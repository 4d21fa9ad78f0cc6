import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchvault.llm import queries
from matchvault.llm.packing import (
    assemble_sequences,
    pack_pieces,
    shortest_pack_first,
    tokenize_into_pieces,
)
from matchvault.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    table,
    make_dirty_df,
)

TOKENIZER_JSON = read_tokenizer("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)


def ids_of(text: str | None) -> np.ndarray:
    return np.array(
        [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2],
        "<u4",
    )


def assert_valid_packing(
    pieces: list, token_ids: dict[int, np.ndarray], capacity: int
) -> dict[int, int]:
    """Assert that pieces cover all documents and sequences without gaps or overlaps; return sequence lengths."""
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        packs.append(
            length + (packs.pop(0) if packs and packs[0] + length <= 16 else 0)
        )
    patterns = shortest_pack_first(histogram, 16)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(packs)


def test_plan_for_trillions_of_pieces_is_small():
    assert (
        len(shortest_pack_first(dict.fromkeys(range(1, 513), 10**12 + 1), 512))
        <= 3 * 512
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = (
        EDGE_CASE_TEXTS
        + ["the same length"] * 300
        + [random_text(n, n) for n in range(60)]
    )
    token_ids = dict(enumerate(map(ids_of, texts)))
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_dirty_df(documents(spark, texts)), TOKENIZER_JSON, 2, 64
        ),
        64,
    )
    pieces = packed_df.collect()
    sequence_lengths = assert_valid_packing(pieces, token_ids, 64)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }
    unpacked = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        num_tokens = sequence_lengths[piece.sequence_id]
        assert len(sequence) == (num_tokens if num_tokens.bit_count() == 1 else 64)
        assert set(sequence[num_tokens:]) <= {7}
        unpacked[piece.doc_id] += sequence[piece.offset :][: piece.length].tolist()
    assert unpacked == {doc_id: tokens.tolist() for doc_id, tokens in token_ids.items()}
    assert {
        sequence_id: sum(row.lengths) for sequence_id, row in sequences.items()
    } == sequence_lengths


def test_power_of_two_length_sequence_is_not_padded(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (4, 5)]
    packed_df = table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = assemble_sequences(packed_df, 64, 7).collect()
    assert {row.sequence_id: len(row.ids) // 4 for row in sequences} == {4: 4, 5: 64}


def test_token_ids_match_reference_tokenizer_on_random_unicode(spark):
    rng = random.Random(1)
    symbols = [
        *map(chr, range(0x560)),
        *"aJI .,!'s\u030c\u0307Σİé×" * 100,
        *["<|ENDOFTEXT|>"] * 20,
    ]
    texts = ["".join(rng.choices(symbols, k=10)) for _ in range(5000)]
    pieces = tokenize_into_pieces(
        documents(spark, texts), TOKENIZER_JSON, 2, 4096
    ).collect()
    assert [piece.ids for piece in sorted(pieces)] == [
        ids_of(text).tobytes() for text in texts
    ]


def test_job_matches_reference_tokenizer_with_low_padding(spark, sample_dir):
    token_ids = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    sequence_lengths = assert_valid_packing(pieces, token_ids, 4096)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(sequence_lengths.values()) > 0.99 * 4096 * len(sequence_lengths)


def test_empty_input(spark):
    assert (
        pack_pieces(queries.tokenize_documents(documents(spark, [])), 64).collect()
        == []
    )


def test_rejects_invalid_input(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, 9), (2, 0, None)], "doc_id long, start long, length long"
            ),
            8,
        )
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            documents(spark, []), read_tokenizer("byte_bpe_50k.json"), 2, 64
        )
