"""SentencePiece encoding and decoding by shared-prefix Viterbi.

No piece crosses a word boundary (a word includes its leading spaces), so a task only needs to
segment the distinct words of its texts. Processing them in sorted order is a depth-first traversal
of a trie: each word's forward pass reuses the states of the prefix it shares with the previous
word. No shuffle is required.

A BPE model's segmentation is not the one with the highest total score. It is the unique one in
which every pair of adjacent pieces would remain separate if BPE ran on that pair alone. Restricting
the forward pass to those transitions reproduces the model's token ids exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tillhouse.llm.arrays import RaggedArray, as_bytes, sizes_to_offsets
from tillhouse.llm.batches import Columns, map_chunks
from tillhouse.llm.corpus import sanitise_text

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

# Larger chunks reuse more words and prefixes, but need more memory per task.
_CHUNK_BYTES = 2 * 1024**2
_MAX_CACHED_STEPS = 1_000_000
_MAX_CACHED_WORD_BYTES = 6 * 1024**2

# Covers whitespace, a ligature, a rare character and long words, so a model type mismatch changes the encoding.
_PROBE_TEXT = (
    "  The ﬁrst\tinternationalisation of   thermohydraulics,\n2048 \U00013000 "
)


class PieceModel:
    """A SentencePiece vocabulary with byte fallback. Pieces are stored with a space in place of ``SPACE_MARKER``.

    With ``follow_merges``, segmentation matches BPE. Otherwise every transition is allowed and the
    segmentation with the highest total score is chosen, as in a unigram model.
    """

    def __init__(
        self,
        processor: sentencepiece.SentencePieceProcessor,
        follow_merges: bool = True,
    ):
        self.follow_merges = follow_merges
        self.unknown_id = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [self.unknown_id] * 256
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
        self.surfaces = pa.array(surfaces, pa.binary())
        self.beginnings = {
            piece[:end] for piece in self.ids for end in range(len(piece) + 1)
        }
        # Also split words between characters that are never adjacent in a piece, e.g. before punctuation and newlines.
        self.parts_words = np.ones((256, 256), bool)
        self.parts_words[:, 0x80:0xC0] = False
        self.parts_words[
            tuple(
                zip(*{pair for piece in self.ids for pair in pairwise(piece.encode())})
            )
        ] = False
        self._words = pa.array([], pa.large_string())
        self._word_ids = RaggedArray.of([]).to_arrow()
        self._forget()

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file on the driver, defaulting to the one in ``$TOKENIZER_DIR``.

        Raises ``ValueError`` if the model normalises its input or lacks byte fallback.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        for follow_merges in (True, False):
            model = cls(processor, follow_merges)
            if model.encode(pa.array([_PROBE_TEXT])).to_pylist() == [
                processor.encode(_PROBE_TEXT)
            ]:
                return model
        raise ValueError(
            f"{path} must be a model with byte fallback that leaves text and blanks as they are"
        )

    def _forget(self) -> None:
        self._steps: dict[str, tuple[str, list]] = {}
        self._transitions: dict[str, dict[str, bool]] = {}
        self._remembered = 0

    def _step(self, text: str) -> tuple[str, list]:
        """Cache and return the longest suffix of ``text`` that is a piece prefix, and the pieces ``text`` ends with."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [piece for piece in suffixes if piece in self.ids]
        candidates = [
            (p, len(p), self.scores[p], self._transitions.setdefault(p, {}))
            for p in pieces
        ]
        self._steps[text] = (
            next(suffix for suffix in suffixes if suffix in self.beginnings),
            candidates,
        )
        self._remembered += 1 + len(candidates)
        return self._steps[text]

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) rebuild both pieces from their characters."""
        self._remembered += 1
        symbols = list(prev_piece + piece)
        get_score = self.scores.get
        while scores := [
            get_score(left + right, -inf) for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -inf:
                break
            merge_idx = scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def segment(self, sorted_words: Iterable[str]) -> RaggedArray:
        """Return each word's token ids. ``path`` holds its trie nodes as (open suffix, forward score, last piece)."""
        path = [("", 0.0, "")]
        prev_word = ""
        ids = []
        offsets = [0]
        for word in sorted_words:
            if self._remembered > _MAX_CACHED_STEPS:
                self._forget()
            prefix_len = min(len(word), len(prev_word))
            if not word.startswith(prev_word[:prefix_len]):
                prefix_len = 0
                while word[prefix_len] == prev_word[prefix_len]:
                    prefix_len += 1
            del path[prefix_len + 1 :]
            for character in word[prefix_len:]:
                path.append(self._extend(path, character))

            end, reversed_ids = len(word), []
            while end:
                piece = path[end][2]
                if piece in self.ids:
                    reversed_ids.append(self.ids[piece])
                else:
                    reversed_ids += [
                        self.byte_ids[byte] for byte in reversed(piece.encode())
                    ]
                end -= len(piece)
            ids += reversed(reversed_ids)
            offsets.append(len(ids))
            prev_word = word
        return RaggedArray(np.array(ids, np.int32), np.array(offsets))

    def _extend(
        self, path: list[tuple[str, float, str]], character: str
    ) -> tuple[str, float, str]:
        """Return the node that extends ``path`` by one character. Out-of-vocabulary characters use byte fallback."""
        text = path[-1][0] + character
        open_suffix, candidates = self._steps.get(text) or self._step(text)
        best_node = None
        for piece, length, score, allowed in candidates:
            _, forward_score, prev_piece = path[-length]
            if self.follow_merges:
                if prev_piece not in allowed:
                    allowed[prev_piece] = self._may_follow(prev_piece, piece)
                if allowed[prev_piece]:
                    return open_suffix, forward_score + score, piece
            elif best_node is None or forward_score + score > best_node[1]:
                best_node = open_suffix, forward_score + score, piece
        return best_node or (open_suffix, path[-1][1], character)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Words from the first chunks, which cover the frequent ones, are cached."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        row_indices = np.full(len(words), -1)
        row_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        cache_misses = np.flatnonzero(row_indices < 0)
        cache_misses = cache_misses[
            pc.sort_indices(words.take(cache_misses)).to_numpy()
        ]
        row_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        segmented = self.segment(
            words.take(cache_misses).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._word_ids, segmented.to_arrow()])
        if self._words.nbytes < _MAX_CACHED_WORD_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(row_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        padded = [
            text and b" " + text.replace(SPACE_MARKER.encode(), b" ")
            for text in as_bytes(texts)
        ]
        text_starts = sizes_to_offsets([len(text) for text in padded])
        data = np.frombuffer(b"".join(padded), np.uint8)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self.parts_words[data[:-1], data[1:]]
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )

        encoded = words.dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_starts, text_starts)), ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes. Null and out-of-range ids map to the unknown piece."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        pieces = self.surfaces.take(
            np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        )
        offsets = sizes_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=token_ids.is_null()), b""
        )
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, ""),
            joined,
        )


def _encode_and_verify(
    texts: pa.Array, model: PieceModel, per_worker: Broadcast
) -> Columns:
    # Each Python worker caches its first copy of the model, so later tasks reuse the transitions already computed.
    model = per_worker.value.setdefault("model", model)
    token_ids = model.encode(texts)
    round_trip = pc.equal(model.decode(token_ids), texts.cast(pa.binary()))
    return {
        "n_tokens": token_ids.value_lengths(),
        "token_ids": token_ids,
        "round_trip": round_trip,
    }


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenise each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    Texts are encoded in full, without BOS or EOS ids; null or empty text has no tokens. ``round_trip``
    is true if the ids decode to the text. It is false only for text containing the space marker U+2581,
    which decodes to a space. Duplicate rows and null ids are encoded as usual, other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select("doc_id", sanitise_text().alias("text"))
    output_schema = "n_tokens long, token_ids array<int>, round_trip boolean"
    encode = partial(
        _encode_and_verify,
        model=model,
        per_worker=docs.sparkSession.sparkContext.broadcast({}),
    )
    return map_chunks(texts, encode, output_schema, size=_CHUNK_BYTES)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Nulls stay null and invalid UTF-8 becomes U+FFFD."""
    ids = encoded.select("doc_id", col("token_ids").cast("array<int>"))
    decoded = map_chunks(
        ids,
        lambda chunk: {"text": model.decode(chunk)},
        "text binary",
        column="token_ids",
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
