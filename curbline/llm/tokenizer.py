"""A pretrained tokenizer, loaded from a file and shipped to the executors with the job."""

import hashlib
import os
import re
import string
import struct
from collections.abc import Callable
from functools import cached_property
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from curbline.llm.batches import to_flat_bytes, from_flat_bytes, iter_strings

ID_BYTES = 4

Encoder = Callable[[str], bytes]

# Latin-1 letters with both upper- and lowercase forms. No Unicode normalisation changes them.
_LETTERS = string.ascii_lowercase + "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_SPACE_AND_LETTERS = re.compile(f" [{_LETTERS}{_LETTERS.upper()}ß]+")

_MEMO_BYTES = 32 * 1024 * 1024


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Tokenizer:
    """A tokenizer loaded from a ``tokenizers`` file (.json) or a SentencePiece model (.model).

    Texts are encoded in full, without added special tokens, truncation or padding.

    With ``by_word``, each worker encodes a word once and stores its ids in a size-bounded cache.
    This is several times faster, and produces the same ids provided that no token spans a word and
    the following punctuation or whitespace. That holds for tokenizers with a GPT-2-style
    pre-tokenizer, but not for SentencePiece models.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._library = "sentencepiece" if path.endswith(".model") else "tokenizers"
        if by_word and self._library == "sentencepiece":
            raise ValueError("A SentencePiece model cannot encode word by word")
        self._definition = Path(path).read_bytes()
        self._by_word = by_word

    @classmethod
    def named(
        cls, name: str, directory: str | None = None, by_word: bool = False
    ) -> "Tokenizer":
        """Load the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], name), by_word
        )

    @property
    def version(self) -> str:
        """A SHA-256 digest of the tokenizer file and the library's name and version."""
        library = f"{self._library} {metadata.version(self._library)}\n"
        return hashlib.sha256(library.encode() + self._definition).hexdigest()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids in the ``pack_ids`` format. Texts must not be null."""
        if not self._by_word:
            return pa.array(map(self._encoder, iter_strings(texts)), pa.large_binary())
        data, text_offsets = to_flat_bytes(texts)
        is_word_start = _word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        encoded_words = self._memo.ids_of(words.dictionary).combine_chunks()
        ids, id_offsets = to_flat_bytes(encoded_words.take(words.indices))
        return from_flat_bytes(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    @cached_property
    def _encoder(self) -> Encoder:
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._definition
            )
            return lambda text: pack_ids(processor.encode(text))
        pipeline = tokenizers.Tokenizer.from_buffer(self._definition)
        pipeline.no_truncation()
        pipeline.no_padding()

        def encode(text: str) -> bytes:
            return pack_ids(pipeline.encode(text, add_special_tokens=False).ids)

        return _with_fast_path(pipeline, encode) if self._by_word else encode

    @cached_property
    def _memo(self) -> "_WordMemo":
        return _WordMemo(self._encoder)

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name] for name in ("_library", "_definition", "_by_word")
        }


class _WordMemo:
    """A bounded cache of token ids by word. It never evicts, since frequent words appear early."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def ids_of(self, words: pa.Array) -> pa.ChunkedArray:
        """Return token ids for distinct ``words``. Lookups scan the cache, so it needs no index."""
        matches = pc.index_in(self._known["word"], words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            map(self._encode, iter_strings(new_words)), pa.large_binary()
        )
        ids = pa.chunked_array(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )

        new_entries = pa.table({"word": new_words, "ids": new_ids})
        if len(new_entries) and self._known.nbytes + new_entries.nbytes <= _MEMO_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets in UTF-8 bytes, with an extra entry for the end.

    It is safe to split at a space or line feed that follows a visible one- or two-byte character,
    and at a comma or full stop that follows an ASCII letter.
    """
    second_previous = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = (previous > 0x20) & (previous < 0x7F) | (
        second_previous >= 0xC3
    ) & (second_previous < 0xE0)
    after_letter = (previous | 0x20 >= ord("a")) & (previous | 0x20 <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(",")) | (current == ord("."))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[2:-1] = is_whitespace & after_visible | is_punctuation & after_letter
    return is_word_start


def _with_fast_path(pipeline: tokenizers.Tokenizer, encode: Encoder) -> Encoder:
    """Wrap ``encode`` to call the model directly for a space followed by Latin-1 letters.

    Normalisation and pre-tokenization cost several times as much as the model itself, and for such
    words they reduce to a per-character mapping. The fast path is enabled only if it matches
    ``encode`` on a probe string.
    """

    def preprocess(text: str) -> str:
        text = pipeline.normalizer.normalize_str(text) if pipeline.normalizer else text
        pre_tokenizer = pipeline.pre_tokenizer
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    probe = f" {_LETTERS}{_LETTERS.upper()}ß"
    tokenize = pipeline.model.tokenize
    translation_table = [preprocess(chr(code)) for code in range(256)]

    def encode_fast(word: str) -> bytes:
        if _SPACE_AND_LETTERS.fullmatch(word):
            return pack_ids(
                [token.id for token in tokenize(word.translate(translation_table))]
            )
        return encode(word)

    return encode_fast if encode_fast(probe) == encode(probe) else encode
