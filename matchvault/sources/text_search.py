"""Multi-pattern search over saved text logs.

Each file is scanned once, in blocks, with one Aho-Corasick automaton built from the terms'
*anchors*. An anchor is the whole term if all terms fit in a broadcast, and a prefix otherwise. Each
anchor match yields a candidate substring for each length of its terms. Candidates are counted per
block and then joined with the terms, so there is no limit on term count or line length.
"""

import codecs
import sys
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchvault.operators.joins import skew_safe_join
from matchvault.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size limit for the broadcast anchors. They are truncated until they fit, down to a minimum of one
# character, which leaves one anchor per first character and term length.
ANCHOR_BYTES = 4 * 2**20
BLOCK_BYTES = 2**20

_ANCHOR_WIDTHS = (2**31 - 1, 16, 8, 5, 4, 3, 2, 1)
_ANCHOR_OVERHEAD_BYTES = 12
_BYTES_PER_TASK = 128 * 2**20
_ROWS_PER_BATCH = 10_000
_CANDIDATES_SCHEMA = pa.schema(
    {
        "log_id": pa.int64(),
        "member": pa.string(),
        "folded": pa.binary(),
        "cut_line": pa.int64(),
        "lines": pa.int64(),
        "first_line": pa.int64(),
    }
)


def search_files(files: DataFrame, root_uri: str, searches: DataFrame) -> DataFrame:
    """Return the matching line count and first matching line for each search and file.

    Each ``term`` is matched literally and case-insensitively. Lines end at LF or CRLF and are
    numbered from 1. Invalid UTF-8 bytes never match, nor does a null or empty term.
    """

    # Lowercase terms in Python, like the files, since the JVM's Unicode case mappings may differ.
    @F.arrow_udf("string")
    def lowercase_terms(terms: pa.Array) -> pa.Array:
        return pa.array(
            [term and term.lower() for term in terms.to_pylist()], pa.string()
        )

    term = F.col("term")
    valid_searches = searches.where((term != "") & ~term.contains("\n"))
    terms = materialize(
        valid_searches.select("search_id", lowercase_terms(term).alias("folded"))
    )
    files = materialize(files.select("log_id", "member", "saved_as", "size_bytes"))
    num_tasks = (files.agg(F.sum("size_bytes")).first()[0] or 0) // _BYTES_PER_TASK
    files = files.repartition(
        max(num_tasks, files.sparkSession.sparkContext.defaultParallelism)
    )

    candidates = _find_candidates(files, root_uri, _select_anchors(terms))
    hits = skew_safe_join(
        candidates, terms.withColumn("folded", F.col("folded").cast("binary")), "folded"
    )
    # A line that spans several blocks can be reported by each of them, so count it only once.
    line_count = F.when(F.col("cut_line").isNull(), F.sum("lines")).otherwise(1)
    group_keys = ["search_id", "log_id", "member"]
    first_line = F.min("first_line").alias("first_line")
    return (
        hits.groupBy(*group_keys, "cut_line")
        .agg(line_count.alias("lines"), first_line)
        .groupBy(*group_keys)
        .agg(F.sum("lines").alias("matching_lines"), first_line)
    )


def _select_anchors(terms: DataFrame) -> list[tuple[str, int, int]]:
    """Return ``(anchor, term length, term hash bitmask)`` for the longest broadcastable anchors."""
    length = F.length("folded").alias("length")
    hash_mask = F.expr("bit_or(shiftleft(1L, int(crc32(binary(folded)) % 64)))")
    total_bytes = F.sum(F.octet_length("anchor") + _ANCHOR_OVERHEAD_BYTES)
    for width in _ANCHOR_WIDTHS:
        anchors = terms.groupBy(
            F.left("folded", F.lit(width)).alias("anchor"), length
        ).agg(hash_mask)
        if (anchors.agg(total_bytes).first()[0] or 0) <= ANCHOR_BYTES:
            break
    return [tuple(row) for row in anchors.collect()]


def _find_candidates(
    files: DataFrame, root_uri: str, anchors: list[tuple]
) -> DataFrame:
    broadcast_anchors = files.sparkSession.sparkContext.broadcast(anchors)
    block_bytes = BLOCK_BYTES
    max_term_length = max((length for _, length, _ in anchors), default=0)

    def iter_candidate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, root = FileSystem.from_uri(root_uri)
        automaton = _build_automaton(broadcast_anchors.value)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_stream(
                f"{root}/{file['saved_as']}", compression=None
            ) as stream:
                for result in _scan(
                    _iter_normalized_blocks(stream, block_bytes),
                    automaton,
                    max_term_length,
                ):
                    yield file["log_id"], file["member"], *result

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_rows = iter_candidate_rows(batches)
        while batch_rows := list(islice(candidate_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_CANDIDATES_SCHEMA
            )

    return (files if anchors else files.limit(0)).mapInArrow(
        search_partition, from_arrow_schema(_CANDIDATES_SCHEMA)
    )


def _build_automaton(anchors: list[tuple]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor, length, hash_mask in anchors:
        automaton.add_word(
            anchor, (*automaton.get(anchor, ()), (len(anchor), length, hash_mask))
        )
    automaton.make_automaton()
    return automaton


def _iter_normalized_blocks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[str, bool]]:
    """Yield ``(text, is_last)`` for each block of a file, lowercased and with CRLF replaced by LF."""
    decoder = codecs.getincrementaldecoder("utf-8")("surrogateescape")
    # Lowercasing a capital sigma is context-sensitive. ``left_context`` represents the preceding
    # text, and a sigma or CR that depends on the following text is carried over to the next block.
    left_context = " "
    pending = ""
    block = stream.read(block_bytes)
    while block:
        next_block = stream.read(block_bytes)
        text = left_context + pending + decoder.decode(block, final=not next_block)
        lowercased, end = text.lower(), len(text)
        if next_block and text.endswith("\r"):
            end -= 1
        elif (
            next_block and "Σ" in text and not f"{text}a".lower().startswith(lowercased)
        ):
            end = text.rindex("Σ")
        text, pending, block = text[:end], text[end:], next_block
        yield lowercased[1 : len(lowercased) - len(pending.lower())].replace(
            "\r\n", "\n"
        ), not next_block
        left_context = "a" if next_block and f"{text}Σ".lower().endswith("ς") else " "


def _scan(
    blocks: Iterable[tuple[str, bool]],
    automaton: ahocorasick.Automaton,
    max_term_length: int,
) -> Iterator[tuple]:
    """Yield ``(candidate, cut_line, lines, first_line)`` tuples for each block.

    ``cut_line`` is the number of a line that spans blocks, or ``None`` for lines within one block.
    """
    overlap, line, boundary_line = "", 1, None
    for block, is_last in blocks:
        text, position, stats = overlap + block, 0, {}
        last_line = line + text.count("\n")
        boundary_lines = (boundary_line, None if is_last else last_line)
        for end, candidate in _iter_occurrences(text, automaton):
            line = line + text.count("\n", position, end)
            position = end
            key = candidate, line if line in boundary_lines else None
            line_count, first_line, previous_line = stats.get(key, (0, line, None))
            stats[key] = line_count + (line != previous_line), first_line, line
        yield from (
            (*key, line_count, first_line)
            for key, (line_count, first_line, _) in stats.items()
        )
        overlap = text[-max_term_length:].rpartition("\n")[2]
        line = boundary_line = last_line


def _iter_occurrences(
    text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(anchor end index, candidate)`` in order for substrings that pass the hash filter."""
    for end, anchor_entries in automaton.iter(text):
        for anchor_length, term_length, hash_mask in anchor_entries:
            start = end + 1 - anchor_length
            candidate = text[start : start + term_length].encode(errors="surrogatepass")
            if hash_mask >> crc32(candidate) % 64 & 1:
                yield end, candidate
