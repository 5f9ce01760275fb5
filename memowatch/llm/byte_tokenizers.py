"""Tokenizers whose tokens map to the exact bytes of a text, so that two tokenizations can be aligned."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from memowatch.errors import ModelError
from memowatch.llm.arrays import segment_sums

SPACE_BYTE = ord(" ")
# Byte-level vocabularies map these bytes to themselves and all other bytes to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# UTF-8 leading bytes of characters that cannot be whitespace.
WORD_START_BYTES = bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
MULTIWORD_TOKEN_PATTERN = re.compile(rb"[^ ] (?:[%b]|\Z)" % re.escape(WORD_START_BYTES))
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words in the Latin blocks, whose character classes are the same in every Unicode version.
PLAIN_WORD_PATTERN = re.compile(r"[\x00-\u024f]{1,64}")

Encoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class ByteTokenizer:
    """A tokenizer file's content and each token's bytes. Serialized with the job, so executors need no file."""

    content: bytes
    is_sentencepiece: bool
    spellings: pa.BinaryArray
    ranked_tokens: int
    """Number of leading ids usable as BPE merge ranks, or 0 if rank-based encoding may differ from the file's."""

    @classmethod
    def load(cls, path: str | Path) -> "ByteTokenizer":
        """Load a SentencePiece ``.model`` that adds a leading space, or a byte-level ``.json`` tokenizer."""
        content = Path(path).read_bytes()
        is_sentencepiece = Path(path).suffix == ".model"
        try:
            token_bytes = list(
                _iter_piece_bytes(content)
                if is_sentencepiece
                else _iter_vocab_bytes(content)
            )
        except KeyError as character:
            raise ModelError(
                f"{path} is not a byte-level tokenizer: it has the character {character}"
            ) from None
        num_ranked = 0 if is_sentencepiece else _count_ranked_tokens(content)
        return cls(
            content, is_sentencepiece, pa.array(token_bytes, pa.binary()), num_ranked
        )

    def __len__(self) -> int:
        return len(self.spellings)

    @property
    def id_type(self) -> np.dtype:
        """The dtype of packed ids: little-endian uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if len(self) <= 2**16 else "<u4")

    def encoder(self) -> Encoder:
        """Return a function that encodes space-prefixed texts to ids, treating special tokens as plain text."""
        if self.is_sentencepiece:
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(
                [text[1:] for text in texts], num_threads=1
            )
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        rank_encoding = self._by_rank() if self.ranked_tokens else None

        def encode(text: str) -> list[int]:
            if rank_encoding and PLAIN_WORD_PATTERN.fullmatch(text):
                return rank_encoding.encode_ordinary(text)
            return tokenizer.encode(text, add_special_tokens=False).ids

        return lambda texts: list(map(encode, texts))

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        """Pack flat ``ids`` into one binary value per text, given the token ``counts`` of the texts."""
        parts = np.split(ids.astype(self.id_type), np.cumsum(counts)[:-1])
        return pa.array([part.tobytes() for part in parts], pa.binary())

    def unpack(self, packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat ids and the token count of each text. The inverse of :meth:`pack`."""
        ids = np.frombuffer(
            b"".join(packed.to_numpy(zero_copy_only=False)), self.id_type
        )
        return (
            ids.astype(np.int64),
            pc.binary_length(packed).to_numpy().astype(np.int64)
            // self.id_type.itemsize,
        )

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the end offset of each token in the decoded bytes of ``ids``."""
        return np.cumsum(
            pc.binary_length(self.spellings).to_numpy()[ids], dtype=np.int64
        )

    def _by_rank(self) -> tiktoken.Encoding:
        ranks = {
            token: rank
            for rank, token in enumerate(
                self.spellings[: self.ranked_tokens].to_pylist()
            )
        }
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


@dataclass(frozen=True)
class TokenizerPair:
    a: ByteTokenizer
    b: ByteTokenizer
    same_bytes: np.ndarray
    """Identity mapping from each A id to the last B id with the same bytes, or -1 if there is none."""
    by_word: bool
    """True if no token spans a word boundary, so each distinct word only needs to be encoded once."""

    @classmethod
    def load(cls, path_a: str | Path, path_b: str | Path) -> "TokenizerPair":
        a = ByteTokenizer.load(path_a)
        b = ByteTokenizer.load(path_b)
        a_tokens = a.spellings.to_pylist()
        b_ids = {token: id_ for id_, token in enumerate(b.spellings.to_pylist())}
        a_to_b_ids = np.array([b_ids.get(token, -1) for token in a_tokens])
        return cls(
            a,
            b,
            a_to_b_ids,
            by_word=not any(map(MULTIWORD_TOKEN_PATTERN.search, [*a_tokens, *b_ids])),
        )

    def encoder(self) -> Callable[[pa.StringArray], list[pa.BinaryArray]]:
        """Return a function that prefixes each text with a space and encodes it to packed A ids and B ids.

        A text gets no ids unless it round-trips byte for byte through both tokenizers.
        """
        encoders = [(tokenizer, tokenizer.encoder()) for tokenizer in (self.a, self.b)]

        def encode_texts(texts: pa.StringArray) -> list[pa.BinaryArray]:
            segments, segment_counts = _split_segments(texts, self.by_word)
            distinct = segments.dictionary
            indices = segments.indices.to_numpy()
            strings = distinct.to_numpy(zero_copy_only=False)
            is_lossless = np.ones(len(distinct), bool)
            encodings = []
            for tokenizer, encode in encoders:
                ids = pa.array(encode(strings), pa.list_(pa.int32()))
                decoded = pc.binary_join(
                    pa.ListArray.from_arrays(
                        ids.offsets, tokenizer.spellings.take(ids.values)
                    ),
                    b"",
                )
                is_lossless &= pc.equal(decoded, distinct.cast(pa.binary())).to_numpy(
                    zero_copy_only=False
                )
                encodings.append((tokenizer, ids))
            is_valid_text = (
                segment_sums(is_lossless[indices], segment_counts) == segment_counts
            )
            indices = indices[np.repeat(is_valid_text, segment_counts)]
            packed = []
            for tokenizer, ids in encodings:
                token_counts = segment_sums(
                    ids.value_lengths().to_numpy()[indices],
                    segment_counts * is_valid_text,
                )
                packed.append(
                    tokenizer.pack(ids.take(indices).flatten().to_numpy(), token_counts)
                )
            return packed

        return encode_texts


def _iter_vocab_bytes(content: bytes) -> Iterator[bytes]:
    unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    tokenizer = Tokenizer.from_buffer(content)
    added_tokens = tokenizer.get_added_tokens_decoder()
    for id_ in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(id_)
        yield (
            token.encode()
            if id_ in added_tokens
            else bytes(char_to_byte[character] for character in token)
        )


def _count_ranked_tokens(content: bytes) -> int:
    """Return the number of leading ids usable as BPE merge ranks, or 0 if the tokenizer does not qualify.

    Merging by rank is several times faster than merging by listed pairs. It gives the same ids if the only
    preprocessing is the standard pre-tokenization regex, the merges produce consecutive ids starting at 256,
    and each token's own bytes encode to that token.
    """
    config = json.loads(content)
    model = Tokenizer.from_buffer(content).model
    pre_tokenizer = config["pre_tokenizer"] or {}
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in config["model"].get("merges", [])
    ]
    is_rank_compatible = (
        (
            config["normalizer"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
        )
        == (None, "ByteLevel", True)
        and all(
            token["special"] and token["id"] >= 256 for token in config["added_tokens"]
        )
        and all(
            [piece.id for piece in model.tokenize(token)] == [id_]
            for id_, token in enumerate(merged_tokens, 256)
        )
    )
    return 256 + len(merged_tokens) if merged_tokens and is_rank_compatible else 0


def _iter_piece_bytes(content: bytes) -> Iterator[bytes]:
    model = SentencePieceProcessor(model_proto=content)
    for id_ in range(len(model)):
        piece = model.id_to_piece(id_)
        yield (
            bytes.fromhex(piece[3:5])
            if model.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )


def _split_segments(
    texts: pa.StringArray, by_word: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and return the dictionary-encoded segments and the segment count per text.

    If ``by_word``, split before every single space that starts a word. Otherwise each text is one segment.
    """
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    _, offsets, content = prefixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(prefixed) + 1)
    data = np.frombuffer(content, np.uint8, offsets[-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    if by_word:
        spaces = (
            np.flatnonzero((data[1:-1] == SPACE_BYTE) & (data[:-2] != SPACE_BYTE)) + 1
        )
        is_boundary[spaces] = np.isin(
            data[spaces + 1], np.frombuffer(WORD_START_BYTES, np.uint8), kind="table"
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return segments.dictionary_encode(), np.diff(np.searchsorted(boundaries, offsets))
