"""Encode texts with a merge-type piece vocabulary, and decode the ids again.

A merge-type tokenizer joins the best-scored neighbouring pieces until none
fit.  The same result is found here by backtracking: take the longest piece
that matches (all matches come from one Aho-Corasick pass), accept it only
if merging it together with the piece before would leave both as they are,
else try the next shorter one, and remember positions that lead nowhere in
a field of flags so that none is tried twice.  Words repeat, so each task keeps
the encodings of those it has met, up to a fixed number of bytes.

The model file is read once where the job is planned; tasks get its
vocabulary by broadcast, and a Python worker holds one however many jobs it
serves.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from eventlake.llm.columns import batch_function

#: Stands for a space inside pieces.
SPACE = "▁"
#: Bytes of words, and of pairs of pieces, that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED = 32 << 20
#: Longer words are not remembered.
LONGEST_REMEMBERED = 64
#: What an entry takes in a dictionary, beside key and value.
ENTRY = 100
#: Ways to cut a text where no piece reaches across, finest first; the first one that leaves every piece whole is used.
CUTS = (
    rf"{SPACE}*[^\W_²]+|{SPACE}*(?:[^\w{SPACE}]|[_²])+|{SPACE}+",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r".+",
)

_NEVER, _FIRST = float("-inf"), float("inf")
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceVocabulary:
    """Pieces with scores and ids, and the two directions of encoding.

    ``pieces`` are (text, score, kind) in id order, kinds as in the model
    file.  Models with user-defined or unused pieces, or whose normalizer
    changes the text, are refused.
    """

    def __init__(self, pieces: list[tuple[str, float, int]], begin: int, end: int):
        if not {kind for _, _, kind in pieces} <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("the model has user-defined or unused pieces, which are not supported")
        self.pieces, self.begin, self.end = pieces, begin, end

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Read a sentencepiece model file."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError("only merge-type models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model's normalizer changes texts, which is not supported")
        if model.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("the model must mark spaces at the start of a word")
        pieces = [(piece.piece, piece.score, piece.type) for piece in model.pieces]
        return cls(pieces, model.trainer_spec.bos_id, model.trainer_spec.eos_id)

    def __reduce__(self) -> tuple:
        return _shared_vocabulary, (tuple(self.pieces), self.begin, self.end)

    @cached_property
    def scores(self) -> dict[str, float]:
        return {text: score for text, score, kind in self.pieces if kind == _NORMAL}

    @cached_property
    def ids(self) -> dict[str, int]:
        return {text: number for number, (text, _, kind) in enumerate(self.pieces) if kind == _NORMAL}

    @cached_property
    def byte_ids(self) -> list[int]:
        found = {int(text[3:5], 16): number for number, (text, _, kind) in enumerate(self.pieces) if kind == _BYTE}
        return [found[byte] for byte in range(256)]

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text in self.scores:
            automaton.add_word(text, (len(text) - 1, text))
        automaton.make_automaton()
        return automaton

    @cached_property
    def cut(self) -> Callable[[str], list[str]]:
        """Splits an escaped text into parts that no piece, and so no merge, reaches across."""
        for pattern in CUTS:
            cut = re.compile(pattern, re.DOTALL).findall
            if all(len(cut(piece)) == 1 for piece in self.scores):
                return cut
        raise AssertionError("the last pattern keeps every piece whole")

    @cached_property
    def known_words(self) -> _Remembered:
        return _Remembered(self.packed)

    @cached_property
    def compatible(self) -> _Remembered:
        return _Remembered(self.fits)

    @cached_property
    def outputs(self) -> list[bytes]:
        """What each id adds to a decoded text, in UTF-8 with spaces."""

        def output(text: str, kind: int) -> bytes:
            if kind == _BYTE:
                return bytes([int(text[3:5], 16)])
            if kind == _UNKNOWN:
                return " ⁇ ".encode()
            return b"" if kind == _CONTROL else text.replace(SPACE, " ").encode()

        return [output(text, kind) for text, _, kind in self.pieces]

    def _merge(self, word: str, short_of: str | None = None) -> list[str]:
        """Join neighbours, best score and then leftmost first, until none fit or the next would make ``short_of``."""
        parts, score = list(word), self.scores.get
        gains = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while gains and (best := max(gains)) > _NEVER:
            at = gains.index(best)
            if parts[at] + parts[at + 1] == short_of:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    @cached_property
    def halves(self) -> dict[str, tuple[str, str] | None]:
        """The two parts whose merge makes a piece; none if merging its characters does not lead to it."""

        def parts(piece: str) -> tuple[str, str] | None:
            found = self._merge(piece, piece)
            return (found[0], found[1]) if len(found) == 2 else None

        return {piece: parts(piece) for piece in self.scores if len(piece) > 1}

    @cached_property
    def tied(self) -> set[str]:
        """Pieces that share their score with others, so that place decides which merges first."""
        counts = Counter(self.scores.values())
        return {piece for piece, score in self.scores.items() if counts[score] > 1}

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the text of both pieces anew gives just these two.

        Undoes their merges, latest first: the parts that met at the border
        must never have fitted together.
        """
        left, right = pair
        if left in self.tied or right in self.tied:
            return self._merge(left + right) == [left, right]
        score, ended, on_left = self.scores.get, _NEVER, False
        while True:
            joined = score(left + right)
            if joined is not None and (joined > ended or joined == ended and not on_left):
                return False
            of_left = score(left, _NEVER) if len(left) > 1 else _FIRST
            of_right = score(right, _NEVER) if len(right) > 1 else _FIRST
            if of_left == of_right == _FIRST:
                return True
            on_left = of_left < of_right
            ended = of_left if on_left else of_right
            halves = self.halves[left if on_left else right]
            if halves is None:
                return False
            left, right = (halves[1], right) if on_left else (left, halves[0])

    @cached_property
    def shorter(self) -> dict[str, str | None]:
        """The next shorter piece that a piece starts with."""

        def prefix(piece: str) -> str | None:
            return next((piece[:size] for size in range(len(piece) - 1, 0, -1) if piece[:size] in self.scores), None)

        return {piece: prefix(piece) for piece in self.scores}

    def split(self, word: str) -> list[str]:
        """The pieces of one part, by backtracking; a character without a piece stands alone."""
        size, compatible, shorter = len(word), self.compatible, self.shorter
        # Matches come by their last character, so the longest from each start is kept.
        longest = [*word, ""]
        for last, (before, piece) in self.matcher.iter(word):
            longest[last - before] = piece
        failed, parts, at = bytearray(size + 1), [], 0
        piece = longest[0]
        while at < size:
            end = at + len(piece)
            if not failed[end] and (compatible[parts[-1], piece] if parts else self.halves.get(piece, True)):
                parts.append(piece)
                at = end
                piece = longest[at]
                continue
            piece = shorter.get(piece)
            while piece is None:
                # Nothing fits after the pieces so far: mark this position and shorten the piece before.
                failed[at] = 1
                last = parts.pop()
                at -= len(last)
                piece = shorter.get(last)
        return parts

    @cached_property
    def packed_pieces(self) -> _Remembered:
        """The id of each piece as bytes; a character without a piece gives the ids of its UTF-8 bytes."""

        def packed(piece: str) -> bytes:
            number = self.ids.get(piece)
            return _packed([number] if number is not None else [self.byte_ids[byte] for byte in piece.encode()])

        return _Remembered(packed)

    def packed(self, word: str) -> bytes:
        """The ids of one part as bytes."""
        return b"".join(map(self.packed_pieces.__getitem__, self.split(word)))

    def encode(self, text: str | None) -> np.ndarray:
        """All ids of ``text`` with begin and end marks, as little-endian unsigned 32-bit integers."""
        words = self.cut(SPACE + text.replace(" ", SPACE)) if text else []
        body = b"".join(map(self.known_words.__getitem__, words))
        return np.frombuffer(b"".join((_packed([self.begin]), body, _packed([self.end]))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8, without the space that encoding puts first."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist()))
        first = next((number for number in ids.tolist() if self.pieces[number][2] != _CONTROL), self.begin)
        return text[1:] if self.pieces[first][0].startswith(SPACE) else text


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _shared_vocabulary(pieces: tuple[tuple[str, float, int], ...], begin: int, end: int) -> PieceVocabulary:
    """The vocabulary of a worker: jobs with the same model get the same one, with all that it remembers."""
    return PieceVocabulary(list(pieces), begin, end)


class _Remembered(dict):
    """Results of ``work`` by argument, worked out on first use; starts afresh when its bytes are used up."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work, self.used = work, 0

    def __missing__(self, key):
        result = self.work(key)
        if len(key) <= LONGEST_REMEMBERED:
            self.used += ENTRY + sys.getsizeof(key) + sys.getsizeof(result)
            if self.used > REMEMBERED:
                self.clear()
                self.used = 0
            self[key] = result
        return result


def piece_codec(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A column function: text to ``ids`` and the ``decoded`` text they give, from one worker a task.

    ``ids`` are packed as little-endian unsigned 32-bit integers, begin and end
    ids included; null counts as the empty text.
    """
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])
    return batch_function(spark, PieceVocabulary.read(model_path), _code_all, "ids binary, decoded string", kind)


def piece_encoder(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A column function: text to its ids alone, as in :func:`piece_codec`."""
    return batch_function(spark, PieceVocabulary.read(model_path), _encode_all, "binary", pa.binary())


def piece_decoder(spark: SparkSession, model_path: str) -> Callable[[Column], Column]:
    """A column function: packed ids back to text (null to null)."""
    return batch_function(spark, PieceVocabulary.read(model_path), _decode_all, "string", pa.string())


def _code_all(vocabulary: PieceVocabulary, texts: list[str | None]) -> list[tuple[bytes, str]]:
    coded = map(vocabulary.encode, texts)
    return [(ids.tobytes(), vocabulary.decode(ids).decode("utf-8", "replace")) for ids in coded]


def _encode_all(vocabulary: PieceVocabulary, texts: list[str | None]) -> list[bytes]:
    return [vocabulary.encode(text).tobytes() for text in texts]


def _decode_all(vocabulary: PieceVocabulary, packed: list[bytes | None]) -> list[str | None]:
    return [
        None if ids is None else vocabulary.decode(np.frombuffer(ids, "<u4")).decode("utf-8", "replace")
        for ids in packed
    ]
