"""Encode texts with a tokenizer file from the ``tokenizers`` library.

Most of a corpus is repeated words. If a tokenizer is known never to merge across word boundaries,
each worker encodes a word once and caches its token ids. The result is identical to encoding whole
texts, which is the fallback for all other tokenizers.
"""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from candleflow.llm.batches import to_binary_array, flatten_bytes

# DataFrames store each sequence of token ids as a binary value packed with this dtype.
TOKEN = np.dtype("<u4")

# Size limit of each worker's word cache: enough for about 800,000 words.
REMEMBERED_BYTES = 32 << 20

_WORDS = pa.schema({"word": pa.large_string(), "ids": pa.binary()})
_MOST_CHUNKS = 256
_WORDS_PER_ROW = 64
_TEXTS_PER_CALL = 32
_DIGIT = "0"
# The split pattern of tokenizers that use an end-of-word suffix and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts as token ids terminated by ``end_id``. Create it once and reuse it in tasks.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file. The
    tokenizer adds no special tokens. Special token strings in a text are encoded as their ids,
    unless ``special_as_text`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, special_as_text: bool = False
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._special_as_text = special_as_text
        self._by_word = _supports_word_splitting(config)
        self._special_leads = bytes(
            {t["content"].encode()[0] for t in config["added_tokens"]}
        )
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = self._word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        tokens, word_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // TOKEN.itemsize
        )
        terminated_tokens = np.insert(tokens.view(TOKEN), offsets[1:], self.end_id)
        return terminated_tokens, offsets + np.arange(len(offsets))

    def _word_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets where a text can be split without changing its tokens."""
        is_space = data == ord(" ")
        is_printable = (data > ord(" ")) & (data <= ord("~"))
        is_letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
        is_start = np.zeros(len(data), bool)
        is_start[1:] = is_printable[:-1] & (is_space | (data == ord("\n")))[1:]
        is_start[1:] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
        # The last space in a run attaches to what follows, if that is definitely an ordinary word.
        is_word_lead = np.append(data > ord(" "), False)
        for lead_byte in _WIDE_SPACE_LEADS + self._special_leads:
            is_word_lead[:-1] &= data != lead_byte
        is_word_lead[text_offsets] = False
        return is_start | (is_space & is_word_lead[1:])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, tokenizing only cache misses."""
        _, cache = self._shared.value
        entries = cache.get("words", _WORDS.empty_table())
        hits = entries.filter(pc.is_in(entries["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, hits["word"])))
        )
        entries = pa.concat_tables([entries, new_entries])
        # Common words appear early, so evict the newest entries first.
        while entries.nbytes > REMEMBERED_BYTES:
            entries = entries[: len(entries) * 3 // 4]
        is_fragmented = entries["ids"].num_chunks > _MOST_CHUNKS
        cache["words"] = entries.combine_chunks() if is_fragmented else entries
        lookup = pa.concat_tables([hits, new_entries])
        return lookup["ids"].combine_chunks().take(pc.index_in(words, lookup["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        """Tokenize ``words`` and return a table of words and token ids, in no particular order.

        The library's per-text overhead is as large as the cost of encoding a word. Alphabetic words
        are therefore packed into rows, each followed by a digit delimiter, which both supported
        tokenizer configurations treat as a word boundary.
        """
        is_packable = pc.and_(
            pc.match_substring_regex(words, r"^[ \n]?\pL+$"), self._by_word
        )
        packable = words.filter(is_packable)
        others = words.filter(pc.invert(is_packable))
        rows = (
            _DIGIT.join([*row, ""])
            for row in batched(packable.to_pylist(), _WORDS_PER_ROW)
        )
        tokens = np.concatenate([np.empty(0, TOKEN), *self._tokenize(rows)])
        ends = np.flatnonzero(tokens == tokens[-1:])
        packable_ids = to_binary_array(
            np.delete(tokens, ends), np.append(0, ends - np.arange(len(ends)))
        )
        other_ids = pa.array(
            [ids.tobytes() for ids in self._tokenize(others.to_pylist())], pa.binary()
        )
        columns = [
            pa.concat_arrays([packable, others]),
            pa.concat_arrays([packable_ids, other_ids]),
        ]
        return pa.table(columns, schema=_WORDS)

    def _tokenize(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        tokenizer, _ = self._shared.value
        tokenizer.encode_special_tokens = self._special_as_text
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, TOKEN)


def _supports_word_splitting(config: dict) -> bool:
    """Check whether ``config`` is one of two configurations where per-word encoding is exact."""
    for token in config["added_tokens"]:
        if token["lstrip"] or token["rstrip"] or token["single_word"]:
            return False
        if set(token["content"]) & set(" \n.," + _DIGIT):
            return False
    model = config["model"]
    delimiter_token = _DIGIT + (model.get("end_of_word_suffix") or "")
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or delimiter_token not in model["vocab"]
    ):
        return False
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
        case {
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ]
        }, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": pattern,
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False},
            ]
        }:
            return pattern == {"Regex": _WORD_PATTERN}
    return False
