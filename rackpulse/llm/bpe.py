"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

The ``tokenizers`` library works on characters, so each of the 256 byte values is mapped to a
printable character. Decoding inverts that mapping. Tokens are byte sequences and may end inside a
multi-byte character, so their bytes are concatenated before being decoded as UTF-8.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from rackpulse.llm.rows import pack, unpack_with_results
from rackpulse.llm.tables import prepare_for_python_udfs, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern the vocabulary was trained with; no token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORDS_PER_CALL = 256
_WORDS_REMEMBERED = 500_000
_OFFSETS = ("token_starts", "token_ends")
_RESULT_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "token_starts": "array<int>",
    "token_ends": "array<int>",
    "decoded_bytes": "binary",
    "round_trips": "boolean",
}


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return [
        chr(byte) if byte in visible_bytes else next(fallback_chars)
        for byte in range(256)
    ]


def load_tokenizer(ranks_path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file of base64 tokens and ranks, by default in TOKENIZER_DIR."""
    path = (
        Path(ranks_path)
        if ranks_path
        else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    entries = (line.split() for line in path.read_bytes().splitlines() if line)
    return tokenizer_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def tokenizer_from_ranks(ranks: Mapping[bytes, int]) -> Tokenizer:
    """Build a BPE tokenizer in which any two tokens that form a third merge at its rank."""
    byte_to_char = bytes_to_unicode()
    vocab = {
        token.decode("latin-1").translate(byte_to_char): rank
        for token, rank in ranks.items()
    }
    merges = [
        (token[:split_idx], token[split_idx:])
        for token in sorted(vocab, key=vocab.get)
        for split_idx in range(1, len(token))
        if token[:split_idx] in vocab and token[split_idx:] in vocab
    ]
    tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def encode(
    documents: DataFrame,
    tokenizer: Tokenizer,
    results: Sequence[str] = ("token_ids", *_OFFSETS),
) -> DataFrame:
    """Tokenize ``text`` without truncation and add the columns selected by ``results``:

    * ``token_ids``, or ``packed_ids``: the same ids as little-endian unsigned 32-bit integers, the
      format that training data loaders memory-map.
    * ``token_starts`` and ``token_ends``: half-open character ranges. A character split across
      tokens is included in each token's range.
    * ``decoded_bytes``: the same output as :func:`decode`, without a second Python worker.
    * ``round_trips``: whether the decoded bytes match the input text.

    Special tokens are never emitted, even if they appear in the text. Null or empty text yields no
    tokens. Rows are encoded independently, so duplicates are preserved and empty input produces
    empty output. Existing columns with the same names as the results are overwritten.
    """
    if not results or not set(results) <= set(_RESULT_TYPES):
        raise ValueError(f"choose results among {', '.join(_RESULT_TYPES)}")
    # Safe to broadcast: the vocabulary is a few megabytes regardless of corpus size.
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, _build_decode_table(tokenizer))
    )

    @F.arrow_udf(", ".join(f"{name} {_RESULT_TYPES[name]}" for name in results))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _BatchEncoder(*tokenizer_bc.value)
        for texts in batches:
            yield pa.StructArray.from_arrays(encoder.encode(texts, results), results)

    encoded = pack(documents, tokens=encode_udf(F.make_valid_utf8("text")))
    return unpack_with_results(encoded.select("row", "tokens.*"), *results)


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids``, adding ``decoded_bytes`` and ``decoded_text`` columns.

    The bytes are lossless, so chunks of a split sequence can be concatenated. In the text, a
    partial character becomes U+FFFD. A null or unknown id also decodes to U+FFFD, and a null list
    decodes to an empty value. Existing columns with the same names are overwritten.
    """
    decode_table_bc = rows.sparkSession.sparkContext.broadcast(
        _build_decode_table(tokenizer)
    )

    @F.arrow_udf("binary")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        return _decode_batch(sequences, decode_table_bc.value)

    decoded = pack(rows, decoded_bytes=decode_udf("token_ids"))
    text = F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return unpack_with_results(
        decoded.withColumn("decoded_text", text), "decoded_bytes", "decoded_text"
    )


def _build_decode_table(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes lookup table by inverting the byte mapping; unused ids are null."""
    codepoint_to_byte = {
        ord(char): byte for byte, char in enumerate(bytes_to_unicode())
    }
    id_to_bytes = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
        pa.binary(),
    )


class _BatchEncoder:
    """Encodes batches of text, caching token ids per word to avoid re-tokenizing repeated words."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: pa.Array):
        self.tokenizer = tokenizer
        self.token_bytes = token_bytes
        self.token_lengths = pc.binary_length(token_bytes).fill_null(0).to_numpy()
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, results: Sequence[str]) -> list[pa.Array]:
        text_bytes = texts.fill_null("").cast(pa.binary())
        data = np.frombuffer(b"".join(text_bytes.to_pylist()), np.uint8)
        text_offsets = _lengths_to_offsets(pc.binary_length(text_bytes))
        word_offsets = _find_word_boundaries(data, text_offsets)
        ids_per_word = self._ids_of(
            _to_binary_array(data, word_offsets).cast(pa.string())
        )

        list_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        ids = ids_per_word.flatten().to_numpy()
        columns = {"token_ids": pa.ListArray.from_arrays(list_offsets, ids)}
        if "packed_ids" in results:
            columns["packed_ids"] = _to_binary_array(
                ids.astype("<u4"), 4 * list_offsets
            )
        if "token_starts" in results or "token_ends" in results:
            char_offsets = _compute_char_offsets(
                data, self.token_lengths[ids], list_offsets
            )
            for name, offsets in zip(_OFFSETS, char_offsets):
                columns[name] = pa.ListArray.from_arrays(list_offsets, offsets)
        if "decoded_bytes" in results or "round_trips" in results:
            columns["decoded_bytes"] = _decode_batch(
                columns["token_ids"], self.token_bytes
            )
            columns["round_trips"] = pc.equal(columns["decoded_bytes"], text_bytes)
        return [columns[name] for name in results]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Dictionary encoding assigns indices in first-seen order, so cached words keep theirs.
        num_cached = min(len(self.known_words), _WORDS_REMEMBERED)
        dict_encoded = pa.concat_arrays(
            [self.known_words[:num_cached], words]
        ).dictionary_encode()
        self.known_words = dict_encoded.dictionary
        new_ids = self._tokenize(self.known_words[num_cached:])
        self.known_ids = pa.concat_arrays([self.known_ids[:num_cached], new_ids])
        return self.known_ids.take(dict_encoded.indices[num_cached:])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        def encode_chunk(start: int) -> list[int]:
            chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
            return self.tokenizer.encode_batch_fast([chunk], is_pretokenized=True)[
                0
            ].ids

        ids_per_chunk = map(encode_chunk, range(0, len(words), _WORDS_PER_CALL))
        ids = np.fromiter(chain.from_iterable(ids_per_chunk), np.int32)
        token_offsets, word_offsets = map(
            _lengths_to_offsets, (self.token_lengths[ids], pc.binary_length(words))
        )
        list_offsets = np.searchsorted(token_offsets, word_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(list_offsets, ids)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no split pattern match can span, using ASCII-only checks.

    Boundaries fall between texts, at the end of a run of letters, and at the start of whitespace.
    """
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def _compute_char_offsets(
    data: np.ndarray, lengths: np.ndarray, list_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute start and end character offsets from token byte lengths, as tokens are contiguous."""
    is_char_start = (data & 0xC0) != 0x80
    byte_offsets = _lengths_to_offsets(lengths)
    char_offsets = _lengths_to_offsets(is_char_start)[byte_offsets]
    text_starts = np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
    starts_mid_char = ~is_char_start[byte_offsets[:-1]]
    return (
        char_offsets[:-1] - starts_mid_char - text_starts,
        char_offsets[1:] - text_starts,
    )


def _decode_batch(sequences: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = sequences.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_range, ids, None)).fill_null(
        "\ufffd".encode()
    )
    list_offsets = _lengths_to_offsets(pc.list_value_length(sequences).fill_null(0))
    return pc.binary_join(pa.ListArray.from_arrays(list_offsets, tokens), b"")


def _lengths_to_offsets(lengths: pa.Array | np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each element's start, followed by the final end."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = prepare_for_python_udfs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    encoded = encode(
        documents, load_tokenizer(), ["packed_ids", "token_ends", "decoded_bytes"]
    )
    return encoded.select(
        "doc_id",
        F.size("token_ends").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1))).alias("chars_covered"),
    )
