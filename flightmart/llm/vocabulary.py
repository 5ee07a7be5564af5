"""Byte-level BPE encoding and decoding with a vocabulary loaded from a ``tokenizers`` JSON file.

Pre-tokenization splits each word into pieces that merges cannot cross. Each piece is encoded as one symbol per byte,
followed by a ``GAP`` separator.
"""

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flightmart.errors import ConfigurationError
from flightmart.llm.pair_index import GAP, Merges
from flightmart.llm.texts import (
    WHITESPACE,
    byte_set,
    from_bytes,
    in_byte_set,
    filter_offsets,
    lengths_to_offsets,
    to_bytes,
    to_lists,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# End of the Latin, Greek and Cyrillic Unicode blocks. Words made of these letters take the vectorized fast path;
# all others are pre-tokenized one at a time.
PLAIN_LETTERS_END = 0x530
MAX_WHITESPACE_CODE_POINT = 0x3000
OTHER, LETTER, SPACE = range(3)

# A tokenizer file is accepted only if this module and the library encode this text to the same token ids.
PROBE_TEXT = (
    "It's  NAÏVE, isn't it?\nYes.\n\n\tThey'll pay $12,345.67 (été)  \r\nдень 東京! "
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


class Vocabulary:
    """BPE vocabulary that is loaded on the driver and serialized with tasks, so executors do not need the file."""

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        model = config["model"]
        alphabet = _byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or any(
            char + end not in model["vocab"]
            for char in alphabet
            for end in ("", suffix)
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "(" + "|".join([*map(re.escape, longest_first), "(?!)"]) + ")"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._token_bytes = self._bytes_by_id(vocab, suffix)

        self._lowers_case = self._pieces("A") == ["a"]
        self._keeps_space = self._pieces(" a") != ["a"]
        letters = [
            char
            for char in map(chr, range(PLAIN_LETTERS_END))
            if char.isalpha() and self._is_plain(char)
        ]
        self._plain_word = f"^ ?[a-z{''.join(letters)}]+$"
        self._kind_by_last_bytes = _classify_trailing_bytes(letters)
        self._breaks = byte_set(
            WHITESPACE + "".join(set(string.punctuation) - set("".join(self._added)))
        )

        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = PROBE_TEXT + " and ".join(self._added) + " " + PROBE_TEXT
        if (
            self.encode(pa.array([probe]))[0].as_py()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(f"{path} splits texts in a way that is not supported")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. Merges never cross word boundaries, so BPE runs once per distinct word."""
        words, offsets = self._cut_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct = dict_encoded.dictionary.view(pa.string())
        is_plain = pc.match_substring_regex(distinct, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        pretokenized = [
            self._spell_plain(distinct.filter(is_plain)),
            self._spell_each(distinct.filter(~is_plain)),
        ]
        symbols, lengths = (np.concatenate(arrays) for arrays in zip(*pretokenized))
        merged = self._merges.apply(symbols)
        word_tokens = to_lists(
            merged[merged != GAP],
            filter_offsets(merged != GAP, lengths_to_offsets(lengths)),
        )
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ordered_tokens = word_tokens.take(positions).take(dict_encoded.indices)
        return to_lists(
            ordered_tokens.values, ordered_tokens.offsets.to_numpy()[offsets]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode lists of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._token_bytes) - 1
        data, offsets = to_bytes(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = from_bytes(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _bytes_by_id(self, vocab: dict[str, int], suffix: str) -> pa.BinaryArray:
        """Build the lookup table from token id to bytes.

        The end-of-word suffix becomes a space, and an empty entry is appended for unknown ids.
        """
        token_bytes = {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        for token, token_id in vocab.items():
            if token_id not in token_bytes:
                stem = token.removesuffix(suffix)
                token_bytes[token_id] = bytes(
                    map(self._byte_of.__getitem__, stem)
                ) + b" " * (stem != token)
        return pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)]
        )

    def _pieces(self, text: str) -> list[str]:
        normalized = self._normalizer.normalize_str(text) if self._normalizer else text
        return [piece for piece, _ in self._splitter.pre_tokenize_str(normalized)]

    def _fold(self, words: pa.Array) -> pa.Array:
        words = pc.utf8_lower(words) if self._lowers_case else words
        return words if self._keeps_space else pc.ascii_ltrim(words, " ")

    def _is_plain(self, letter: str) -> bool:
        """Check whether the ``_spell_plain`` fast path handles this letter the same way as the tokenizer."""
        word = f"a{letter}a"
        pieces = [
            bytes(map(self._byte_of.__getitem__, piece)) for piece in self._pieces(word)
        ]
        return pieces == [self._fold(pa.scalar(word)).as_py().encode()]

    def _cut_words(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts at guaranteed piece boundaries and return the words with per-text offsets.

        Splits occur before a run of whitespace, between a letter and punctuation, and between a single line feed and a
        letter. A word may still contain several pieces.
        """
        data, offsets = to_bytes(texts)
        padded = np.pad(data, (2, 1))
        positions = np.flatnonzero(in_byte_set(data, self._breaks))
        byte = data[positions]
        prev_kind = self._kind_by_last_bytes[padded[positions], padded[1:][positions]]
        is_boundary = np.where(
            byte_set(WHITESPACE)[byte], prev_kind != SPACE, prev_kind == LETTER
        )
        line_ends = positions[is_boundary & (byte == ord("\n"))]
        starts = np.zeros(len(data) + 1, bool)
        starts[positions] = is_boundary
        starts[line_ends + 1] |= byte_set(string.ascii_letters)[padded[line_ends + 3]]
        starts[offsets] = True
        word_offsets = np.flatnonzero(starts)
        return from_bytes(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _spell_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and per-word symbol counts for single-piece words (vectorized fast path)."""
        data, offsets = to_bytes(self._fold(words))
        symbols = self._inner_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[data[last_indices]]
        return np.insert(symbols, offsets[1:], GAP), np.diff(offsets) + 1

    def _spell_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and per-word symbol counts for arbitrary words (slow path).

        Applies the tokenizer's own added tokens, normalizer and pre-tokenizer to each word.
        """
        inner_ids, final_ids = (
            dict(zip(self._byte_of, ids.tolist()))
            for ids in (self._inner_ids, self._final_ids)
        )
        symbols, offsets = [], [0]
        for word in words.to_pylist():
            for part in self._added_pattern.split(word):
                if part in self._added:
                    symbols += [self._added[part], GAP]
                    continue
                for piece in self._pieces(part):
                    symbols += [
                        *map(inner_ids.__getitem__, piece[:-1]),
                        final_ids[piece[-1]],
                        GAP,
                    ]
            offsets.append(len(symbols))
        return np.array(symbols, np.int32), np.diff(offsets)


def _classify_trailing_bytes(letters: list[str]) -> np.ndarray:
    """Build a lookup table that classifies a text's last character from its final two bytes.

    ``LETTER`` means it is definitely one of ``letters``; ``SPACE`` means it may be whitespace.
    """
    kinds = np.full((256, 256), OTHER, np.uint8)
    spaces = filter(str.isspace, map(chr, range(MAX_WHITESPACE_CODE_POINT + 1)))
    for kind, chars in ((LETTER, letters), (SPACE, spaces)):
        for *leading_bytes, last_byte in map(str.encode, chars):
            kinds[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = kind
    return kinds
