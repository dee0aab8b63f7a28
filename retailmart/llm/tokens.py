"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailmart.llm import ragged
from retailmart.llm.kernels import map_batches, iter_text_batches
from retailmart.llm.words import WordSpans, to_utf8_bytes

ID_BYTES = 4

# Per-worker cache limits: 96 MB of slots, each holding a word's fingerprint and the offset and
# count of its token ids, plus up to 64 MB of token ids.
_WORD_SLOTS = 2**22
_ID_BYTES_REMEMBERED = 2**26

_SEPARATOR = b" ~ "
_SPACING_SAMPLE = b" One word,  two\twords\r\n\nand 3 more "


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split into pieces of up to ``max_tokens``.

    ``tokenizer_file`` is a local JSON file for the tokenizers library; its content is broadcast.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document,
    its ``length``, and the ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields one piece containing only ``end_id``. Rows with a null or duplicate id are tokenized
    normally.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]):
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists with it.
        encoder = broadcast.value.setdefault(
            "encoder", _CachingEncoder(broadcast.value["definition"])
        )
        for batch in iter_text_batches(batches):
            pieces = []
            for doc_id, encoded_text in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = encoded_text + pack("<I", end_id)
                for piece_idx, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_tokens)
                ):
                    piece = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                    pieces.append(
                        (doc_id, piece_idx, start, len(piece) // ID_BYTES, piece)
                    )
            yield list(zip(*pieces))

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _CachingEncoder:
    """Encoder that caches token ids per word if the tokenizer treats whitespace only as a delimiter."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._slots: np.ndarray | None = None
        self._ids = bytearray()

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._is_word_by_word:
            return self._encode_each(to_utf8_bytes(texts))
        words = WordSpans(texts)
        _, starts, counts = self._look_up(words).T
        ids = np.frombuffer(self._ids, "<u4")[ragged.concat_ranges(starts, counts)]
        ends = np.cumsum(ragged.segment_sums(counts, words.per_text))
        return [token_ids.tobytes() for token_ids in np.split(ids, ends[:-1])]

    def _look_up(self, words: WordSpans) -> np.ndarray:
        """Return each word's cache entry. On a miss, tokenize the word and overwrite its slot."""
        if self._slots is None or len(self._ids) > _ID_BYTES_REMEMBERED:
            self._slots, self._ids = np.zeros((_WORD_SLOTS, 3), np.int64), bytearray()
        fingerprints = words.fingerprints.view(np.int64)
        entries = self._slots.take(fingerprints & (_WORD_SLOTS - 1), axis=0)
        misses = np.flatnonzero(entries[:, 0] != fingerprints)
        new_keys, first_indices, inverse = np.unique(
            fingerprints[misses], return_index=True, return_inverse=True
        )

        encoded = self._encode_words(words.take(misses[first_indices]))
        counts = np.fromiter(map(len, encoded), np.int64) // ID_BYTES
        starts = len(self._ids) // ID_BYTES + ragged.offsets(counts)[:-1]
        self._ids += b"".join(encoded)
        self._slots[new_keys & (_WORD_SLOTS - 1)] = new_entries = np.column_stack(
            [new_keys, starts, counts]
        )
        entries[misses] = new_entries[inverse]
        return entries

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one delimited text for speed, or individually if it cannot be split back."""
        joined, separator = self._encode_each([_SEPARATOR.join(words), _SEPARATOR])
        parts = joined.split(separator) if separator else []
        is_valid_split = len(parts) == len(words) and not any(
            len(part) % ID_BYTES for part in parts
        )
        return parts if is_valid_split else self._encode_each(words)

    def _encode_each(self, texts: Iterable[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_word_by_word(self) -> bool:
        encoded_text, *encoded_words = self._encode_each(
            [_SPACING_SAMPLE, *_SPACING_SAMPLE.split()]
        )
        return encoded_text == b"".join(encoded_words)
