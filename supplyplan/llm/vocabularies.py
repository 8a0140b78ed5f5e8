"""Wrappers for pretrained tokenizers that expose token bytes and encode Arrow batches of texts.

Each tokenizer file is read once on the driver and shipped to the executors with the tasks.
"""

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from supplyplan.llm.words import Ragged

EncodeWords = Callable[[list[str]], list[list[int]]]

# True for bytes that never end a UTF-8 whitespace character. U+3000 is the highest whitespace code point.
IS_WORD_END_BYTE = ~np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Short words of Latin, Greek and Cyrillic characters, whose categories are the same in all Unicode versions in use.
COMMON_WORD_PATTERN = re.compile(r"[\t\n\r -~\xa1-\u024f\u0384-\u04ff]{1,64}")

# An encoder clears its word cache once it exceeds this many characters, capping memory at about 70 MB for prose.
REMEMBERED_CHARS = 2**22


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """A byte-level BPE tokenizer, stored in the JSON format of the ``tokenizers`` library."""

    definition: str

    def token_bytes(self) -> list[bytes]:
        """Return token bytes by id. Visible Latin-1 bytes are stored as is, and others as code points from U+0100."""
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
        ]
        non_printable = sorted(set(range(256)) - set(printable))
        byte_decoder = dict(enumerate(non_printable, start=256))
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(self.definition)["model"]["vocab"].items()
        }
        return [
            id_to_token.get(token_id, "").translate(byte_decoder).encode("latin-1")
            for token_id in range(max(id_to_token) + 1)
        ]

    def load(self) -> EncodeWords:
        """Build a word encoder. Common words use ``tiktoken``, which is several times faster, when its output is identical."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True

        def encode_word(word: str) -> list[int]:
            return tokenizer.encode(word, add_special_tokens=False).ids

        if not self.merges_by_rank():
            return lambda words: list(map(encode_word, words))
        ranks = {token: token_id for token_id, token in enumerate(self.token_bytes())}
        fast_encoder = tiktoken.Encoding(
            "",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return lambda words: [
            (
                fast_encoder.encode_ordinary(w)
                if COMMON_WORD_PATTERN.fullmatch(w)
                else encode_word(w)
            )
            for w in words
        ]

    def merges_by_rank(self) -> bool:
        """Return whether the tokenizer applies only the standard byte-level split, then merges in token id order."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        merged_ids = [
            model["vocab"].get("".join(merge).replace(" ", ""))
            for merge in model["merges"]
        ]
        return (
            config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and merged_ids == list(range(256, 256 + len(merged_ids)))
        )


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model that prepends a space to its input."""

    model: bytes

    def token_bytes(self) -> list[bytes]:
        """Return token bytes by id. SentencePiece represents a space as U+2581 and a raw byte as ``<0xHH>``."""
        processor = SentencePieceProcessor(model_proto=self.model)
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(
                map(processor.id_to_piece, range(len(processor)))
            )
        ]

    def load(self) -> EncodeWords:
        processor = SentencePieceProcessor(model_proto=self.model)
        return lambda words: processor.encode(
            [word[1:] for word in words], num_threads=1
        )


Vocabulary = ByteLevelVocabulary | PieceVocabulary


def read_vocabulary(filename: str, folder: str | None = None) -> Vocabulary:
    """Read a ``.json`` or ``.model`` tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    if path.suffix == ".json":
        return ByteLevelVocabulary(path.read_text(encoding="utf-8"))
    return PieceVocabulary(path.read_bytes())


def get_token_bytes(vocabulary: Vocabulary) -> pa.Array:
    """Return token bytes by id. Raise ``ValueError`` if any token crosses a ``pretokenise`` word boundary."""
    tokens = vocabulary.token_bytes()
    for token in tokens:
        if b" " in token[1:] and any(
            IS_WORD_END_BYTE[a] and b == ord(" ") for a, b in zip(token, token[1:])
        ):
            raise ValueError(f"the token {token!r} spans words")
    return pa.array(tokens, pa.binary())


@dataclass(frozen=True)
class PretokenisedTexts:
    """Space-prefixed texts with dictionary-encoded words: ``places`` holds each text's indices into ``distinct``."""

    texts: pa.Array
    distinct: np.ndarray
    places: Ragged

    def are_spelt_by(self, ids: Ragged, token_bytes: pa.Array) -> np.ndarray:
        """Return whether each text's token ids decode to exactly its original bytes."""
        by_token = Ragged.of_binary(token_bytes.take(ids.values), np.uint8)
        decoded = Ragged(by_token.values, by_token.bounds[ids.bounds]).to_binary()
        return pc.equal(decoded, self.texts).to_numpy(zero_copy_only=False)


def pretokenise(texts: pa.Array) -> PretokenisedTexts:
    """Split each text before every non-final space that follows a visible character. Null or empty texts have no words."""
    texts = texts.cast(pa.string()).fill_null("")
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    text_bytes = Ragged.of_binary(prefixed, np.uint8)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1:-1] = (text_bytes.values[1:] == ord(" ")) & IS_WORD_END_BYTE[
        text_bytes.values[:-1]
    ]
    is_boundary[text_bytes.bounds[1:] - 1] = False
    is_boundary[text_bytes.bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = Ragged(text_bytes.values, word_offsets).to_binary().dictionary_encode()
    word_indices = Ragged(
        words.indices.to_numpy(), np.searchsorted(word_offsets, text_bytes.bounds)
    )
    distinct_words = words.dictionary.view(pa.string()).to_numpy(zero_copy_only=False)
    return PretokenisedTexts(prefixed.cast(pa.binary()), distinct_words, word_indices)


class Encoder:
    """Encodes texts word by word with multiple tokenizers, caching the result for each distinct word.

    Tokens never cross word boundaries, so this matches encoding the full text at a fraction of the cost.
    Special token strings are treated as plain text.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._encoders = [vocabulary.load() for vocabulary in vocabularies]
        self._forget()

    def ids(self, words: PretokenisedTexts) -> list[Ragged]:
        """Return the token ids of each text, as one ragged array per tokenizer."""
        if self._known_chars > REMEMBERED_CHARS:
            self._forget()
        word_to_index = self._numbers
        cached_count = len(self._numbers)
        cache_indices = np.array(
            [
                word_to_index.setdefault(word, len(word_to_index))
                for word in words.distinct
            ],
            np.intp,
        )
        new_words = words.distinct[cache_indices >= cached_count].tolist()
        self._known_chars += sum(map(len, new_words))
        self._known_ids = [
            pa.concat_arrays([cached_ids, pa.array(encode(new_words), cached_ids.type)])
            for cached_ids, encode in zip(self._known_ids, self._encoders)
        ]
        by_word = (
            cached_ids.take(cache_indices[words.places.values])
            for cached_ids in self._known_ids
        )
        return [
            Ragged(ids.values.to_numpy(), ids.offsets.to_numpy()[words.places.bounds])
            for ids in by_word
        ]

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._known_chars = 0
        self._known_ids = [pa.array([], pa.list_(pa.int32())) for _ in self._encoders]
