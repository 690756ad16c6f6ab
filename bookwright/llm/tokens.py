"""Turning documents into pieces of token ids that fit a training sequence."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from bookwright.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    from_binary,
    hash_spans,
    split_batches,
    ragged_indices,
)
from bookwright.llm.frames import column_ddl, map_batches

TOKEN_ID_DTYPE = np.dtype("<u4")
_CACHED_WORDS = 400_000
_CACHED_BYTES = 6 << 20
_WORDS_PER_CALL = 128
# Whether a UTF-8 byte certainly begins something other than white space. The four exceptions can begin Unicode spaces.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and cut what exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it), ``length``, and ``ids`` as
    little-endian unsigned 32-bit numbers. The first piece takes the remainder and all later ones are full.
    A null or empty text is the end id alone, and the spelling of a special token in a text is ordinary text.
    Every row is tokenized, also if it is repeated or its id is null. Other columns are ignored.
    """
    # A worker keeps its copy of a broadcast from task to task, and with it the encoder that it puts there.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:
            shared.value["encoder"] = CachingEncoder(shared.value["definition"])
        for batch in split_batches(batches):
            encoded = shared.value["encoder"].encode(batch["text"])
            sizes = encoded.lengths + 1
            doc, piece = ragged_indices(-(-sizes // capacity))
            first = ((sizes - 1) % capacity + 1)[doc]
            length = np.where(piece == 0, first, capacity)
            ids = RaggedArray(
                np.insert(encoded.values, encoded.bounds[1:], end_id),
                lengths_to_offsets(length),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc),
                    "piece": piece.astype(np.int32),
                    "start": first + piece * capacity - length,
                    "length": length,
                    "ids": ids.to_binary(),
                }
            )

    schema = (
        f"{column_ddl(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    )
    return map_batches(docs.select("doc_id", "text"), cut, schema)


class CachingEncoder:
    """A tokenizer that encodes each distinct word once, where that gives the same ids.

    A plain byte-level BPE always starts a token at the space before a word and after its last letter, so its
    texts can be cut there and put together from a cache. Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spellings = map(
            self._tokenizer.id_to_token,
            range(self._tokenizer.get_vocab_size(with_added_tokens=False)),
        )
        self._token_bytes = np.fromiter(
            (len(spelling or "") for spelling in spellings), np.int64
        )
        self._by_word = self._token_bytes.all() and _is_plain_byte_level(
            self._tokenizer
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The token ids of each text."""
        if not self._by_word:
            return self._encode_whole(texts.fill_null("").to_pylist())
        if (
            len(self._cache) > _CACHED_WORDS
            or len(self._cache.words.values) > _CACHED_BYTES
        ):
            self._cache = WordCache()

        data, bounds = from_binary(texts)
        is_cut = _word_start_mask(RaggedArray(data, bounds))
        is_cut[1:-1] |= _word_end_mask(data)
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = RaggedArray(data, cuts).to_binary().dictionary_encode()
        entries = self._cache.find(words.dictionary)
        if (is_new := entries < 0).any():
            new = from_binary(words.dictionary.filter(is_new))
            entries[is_new] = self._cache.add(new, self._encode_words(new))
        ids = from_binary(
            self._cache.ids.to_binary().take(entries).take(words.indices),
            TOKEN_ID_DTYPE,
        )
        return RaggedArray(ids.values, ids.bounds[np.searchsorted(cuts, bounds)])

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        """Encode many words per call, and tell their ids apart by the bytes that each token covers."""
        begins_call = ~_word_start_mask(words)[words.bounds]
        begins_call[::_WORDS_PER_CALL] = True
        calls = (
            RaggedArray(words.values, words.bounds[begins_call])
            .to_binary()
            .cast(pa.string())
        )
        ids = self._encode_whole(calls.to_pylist()).values
        return RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.bounds),
        )

    def _encode_whole(self, texts: list[str]) -> RaggedArray:
        # One text per call keeps the tokenizer to the task's own core.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
            lengths_to_offsets(list(map(len, ids))),
        )


class WordCache:
    """Numbered ``words`` with their token ``ids``. A word is found by its hash and confirmed by its bytes."""

    def __init__(self) -> None:
        # Entry 0 is the empty word under the highest hash, so that every search ends at some entry.
        self.words = RaggedArray(np.empty(0, np.uint8), np.zeros(2, np.int64))
        self.ids = RaggedArray(np.empty(0, TOKEN_ID_DTYPE), np.zeros(2, np.int64))
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._entries)

    def find(self, words: pa.Array) -> np.ndarray:
        """The entry of each word, or -1."""
        entries = self._entries[
            np.searchsorted(self._hashes, _hashes(from_binary(words)))
        ]
        is_same = pc.equal(self.words.to_binary().take(entries), words)
        return np.where(is_same.to_numpy(zero_copy_only=False), entries, -1)

    def add(self, words: RaggedArray, ids: RaggedArray) -> np.ndarray:
        """Keep some more words, and return their entries."""
        hashes = _hashes(words)
        entries = len(self) + np.arange(len(hashes))
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, places, hashes[order])
        self._entries = np.insert(self._entries, places, entries[order])
        self.words, self.ids = _concat_ragged(self.words, words), _concat_ragged(
            self.ids, ids
        )
        return entries


def _hashes(words: RaggedArray) -> np.ndarray:
    return hash_spans(words.values, words.bounds[:-1], words.lengths)


def _concat_ragged(upper: RaggedArray, lower: RaggedArray) -> RaggedArray:
    bounds = np.concatenate([upper.bounds, len(upper.values) + lower.bounds[1:]])
    return RaggedArray(np.concatenate([upper.values, lower.values]), bounds)


def _word_start_mask(texts: RaggedArray) -> np.ndarray:
    """For each position, the end included, whether a space is there with a word of the same row after it."""
    starts = np.zeros(len(texts.values) + 1, bool)
    starts[:-2] = (texts.values[:-1] == ord(" ")) & _IS_WORD_START[texts.values[1:]]
    starts[texts.bounds[1:] - 1] = False
    return starts


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """For each gap between two bytes, whether an ASCII letter is followed by white space, a digit or a common mark."""
    return ((data[:-1] | 0x20) - ord("a") < 26) & (data[1:] < ord("A"))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
