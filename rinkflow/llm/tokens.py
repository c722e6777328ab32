"""Batch tokenization of texts into token ids."""

import re
import string
from array import array
from itertools import islice

import numpy as np
import pyarrow as pa

from rinkflow.llm.arrays import RaggedArray, lengths_to_offsets
from rinkflow.llm.words import CASE_SENSITIVE_TABLE, SPACE, WordSpans, translate_bytes

# Each cache entry takes about 130 bytes.
MAX_CACHED_WORDS = 340_000

_LETTER, _MARK = 1, 2
_END_OF_CYRILLIC = 0x530
_PROBE_TEXT = f" It's 42°,  déjà\tvu:\r\n\nthe the END. {string.ascii_letters.join(string.punctuation)}"


class TextEncoder:
    """Encodes whole texts with any tokenizer, loaded from its JSON definition string."""

    def __init__(self, tokenizer_json: str):
        # Import lazily: this optional dependency is only needed for packing.
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        rows = [
            np.array(self._encode_one(text), np.uint32) for text in _decode_texts(texts)
        ]
        return RaggedArray(
            np.concatenate(rows), lengths_to_offsets(list(map(len, rows)))
        )

    def _encode_one(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class CachedWordEncoder(TextEncoder):
    """Encodes each distinct word once, which is about ten times faster than encoding whole texts.

    The ids match `TextEncoder` if the pre-tokenizer splits text into runs of letters and
    non-letters and drops whitespace; the constructor checks this on a probe text. The word cache
    is bounded in size and never affects the output.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known: dict[bytes, bytes] = {}
        self._spellings = self._spell_letters()
        self._only_letters = re.compile(f"[{''.join(map(chr, self._spellings))}]+")
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation) - set("".join(added_tokens))
        self._kinds = bytes(
            _LETTER * (chr(code) in string.ascii_letters)
            + _MARK * (chr(code) in punctuation)
            for code in range(256)
        )
        probe_matches = self.encode(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._encode_one(_PROBE_TEXT)
        if not probe_matches or any(map(str.isalpha, added_tokens)):
            raise ValueError(
                "This tokenizer does not work word by word; pass by_word=False"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        words = WordSpans(self._with_marks_apart(texts), CASE_SENSITIVE_TABLE)
        dict_encoded = words.spelled().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = [
            self._known.get(word) or self._learn(word) for word in distinct_words
        ]
        ids = RaggedArray.from_binary(pa.array(packed_ids, pa.binary()), np.uint32)
        ids = ids.take(dict_encoded.indices.to_numpy())
        return RaggedArray(ids.values, ids.bounds[words.bounds])

    def _spell_letters(self) -> dict[int, str]:
        """Map Latin, Greek and Cyrillic letters to their normalized, pre-tokenized forms."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            parts = (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]
                if pre_tokenizer
                else [normalized]
            )
            if len(parts) == 1 and normalized.isalpha():
                translation_table[ord(letter)] = parts[0]
        return translation_table

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and trailing punctuation to reduce word cardinality."""
        text_bytes = RaggedArray.from_binary(texts)
        char_classes = translate_bytes(texts, self._kinds).values
        split_offsets = (
            np.flatnonzero((char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK))
            + 1
        )
        bounds = text_bytes.bounds + np.searchsorted(split_offsets, text_bytes.bounds)
        return RaggedArray(
            np.insert(text_bytes.values, split_offsets, SPACE), bounds
        ).to_binary()

    def _learn(self, word: bytes) -> bytes:
        """Encode and cache a word. Eviction keeps the oldest words, which tend to be frequent."""
        text = word.decode(errors="replace")
        if self._only_letters.fullmatch(text):
            # A lookup table replaces normalization and pre-tokenization, which dominate runtime.
            tokens = self.tokenizer.model.tokenize(text.translate(self._spellings))
            ids = [token.id for token in tokens]
        else:
            ids = self._encode_one(text)
        if len(self._known) >= MAX_CACHED_WORDS:
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS * 3 // 4))
        return self._known.setdefault(word, array("I", ids).tobytes())


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [(text or b"").decode(errors="replace") for text in encoded]
