"""Token ids of whole texts, from a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

#: Every document ends with this id.
END = (2).to_bytes(4, "little")
#: Texts to encode in one call: the words of more take up much of a task's memory.
TOGETHER = 500
#: Texts or words to hand to the tokenizer in one call. What it returns is many times larger than the ids.
AT_ONCE = 200
#: Latin letters, each with one lower-case form, and the punctuation after them.
PLAIN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?]*)$"


def tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's JSON, read by the driver and sent to every executor."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _ids(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for part in batched(texts, AT_ONCE):
        for found in tokenizer.encode_batch_fast(list(part), add_special_tokens=False):
            yield np.array(found.ids, "<u4")


class KnownIds:
    """Ids of words, computed once by ``compute`` for many new words together.

    Emptied when it holds ``limit`` words, so a process's memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], limit: int):
        self.compute, self.limit = compute, limit
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([""], pa.large_string()), pa.array([b""], pa.large_binary())

    def of(self, words: pa.Array) -> pa.Array:
        if len(self.words) > self.limit:
            self.forget()
        numbered = words.dictionary_encode()
        # The hash table is that of the fewer words asked for, not of all remembered ones.
        known = pc.index_in(self.words, numbered.dictionary)
        place = np.full(len(numbered.dictionary), -1)
        place[known.drop_null().to_numpy()] = np.flatnonzero(known.is_valid())
        is_new = place < 0
        if is_new.any():
            new = numbered.dictionary.filter(pa.array(is_new))
            place[is_new] = np.arange(len(self.words), len(self.words) + len(new))
            self.words = pa.concat_arrays([self.words, new])
            self.ids = pa.concat_arrays([self.ids, self.compute(new.to_pylist())])
        return self.ids.take(pa.array(place).take(numbered.indices))


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, followed by :data:`END`.

    For byte-level tokenizers that lower the case, drop white space, part letters
    from punctuation and mark the ends of words with ``</w>``. Arrow splits the
    texts, numbers the words and parts plain letters from the punctuation after
    them, so only words that are not remembered are handled one by one. Plain
    letters need no normalising and go to the tokenizer's model together, as one text.
    """

    def __init__(self, tokenizer_json: str, limit: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.letters, self.others = KnownIds(self._encode_letters, limit), KnownIds(self._encode_others, limit // 4)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; NULL is an empty text."""
        found = self._encode_texts(texts)
        # Spark keeps a process for later stages, which would have less memory without what Arrow has spare.
        pa.default_memory_pool().release_unused()
        return found

    def _encode_texts(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        numbered = words.flatten().dictionary_encode()
        ids = self._encode_words(numbered.dictionary).take(numbered.indices)
        data = memoryview(ids.buffers()[2] or b"")
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])].tolist()
        return [b"".join((data[a:b], END)) for a, b in zip(bounds, bounds[1:])]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        parts = pc.extract_regex(words, PLAIN)
        letters = pc.fill_null(pc.utf8_lower(pc.struct_field(parts, "letters")), "")
        others = pc.if_else(parts.is_valid(), pc.struct_field(parts, "marks"), words)
        return pc.binary_join_element_wise(self.letters.of(letters), self.others.of(others), pa.scalar(b"", pa.large_binary()))

    def _encode_letters(self, words: list[str]) -> pa.Array:
        texts = [" ".join(words[k : k + 100]) for k in range(0, len(words), 100)]
        ids = np.concatenate([*_ids(self.model, texts)])
        ends = np.append(0, 4 * np.flatnonzero(self.ends_word[ids]) + 4)
        if len(ends) != len(words) + 1:
            raise ValueError("The tokenizer doesn't mark the end of every word")
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _encode_others(self, words: list[str]) -> pa.Array:
        return pa.array([ids.tobytes() for ids in _ids(self.tokenizer, words)], pa.large_binary())


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this process. Its tasks share it, with the words that it remembers."""
    return TextEncoder(tokenizer_json)
