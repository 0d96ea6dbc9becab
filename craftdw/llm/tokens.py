"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search keeps one best path to each position in a window as long as the longest
piece.  Once all those paths pass through one boundary, the pieces before it are
final: they are committed and forgotten, so memory does not grow with the text.

Unigram models take the path with the highest score.  In models made of byte-pair
merges exactly one piece can end the encoding of each prefix: the one that the
merges keep apart from the piece before it.  Both give the ids the model defines.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from craftdw.llm.words import slices

SPACE = "▁"  # stands for a blank in pieces
_UNIGRAM, _BPE = 1, 2
_KNOWN_BYTES = 100 << 20  # that a worker spends on segmented runs it remembers
_SLICE = 512 << 10  # bytes of text encoded at once
_KNOWN_PAIRS = 1_000_000  # neighbouring pieces that a worker remembers as apart or not


class _Known(dict):
    """Encoded runs; a run that is missing is encoded when it is looked up.

    Long runs seldom come again and are not kept.  When the rest fill their room, all go.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.room = encode, _KNOWN_BYTES

    def __missing__(self, run: str) -> bytes:
        found = self.encode(run)
        if len(run) <= 64:
            self.room -= 250 + 4 * len(run) + len(found)  # two objects and their place in the dictionary
            if self.room < 0:
                self.clear()
                self.room = _KNOWN_BYTES
            self[run] = found
        return found


class Pieces:
    """A model's pieces, with encoding and decoding of single texts and of columns."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        self.processor = SentencePieceProcessor(model_proto=model)
        kinds = proto.SentencePiece
        usable = (kinds.NORMAL, kinds.USER_DEFINED)
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in usable}
        self.scores = [p.score for p in proto.pieces]
        self.longest = max(map(len, self.ids), default=1)
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        self.unknown = self.processor.unk_id()
        self.unknown_score = min(self.scores, default=0.0) - 10
        self.dummy_prefix = proto.normalizer_spec.add_dummy_prefix
        self.runs = self._independent_runs()
        # the last merge that makes each piece of a byte-pair vocabulary; some pieces are never made
        self.halves = {p: h for p in self.ids if len(h := self._merge(p, 2)) <= 2} if self.kind == _BPE else {}
        self.made = {p: self.ids[p] for p in self.halves} or self.ids
        self.known = _Known(self._encode)
        self.apart: dict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0  # entries in apart

        surface = [self._surface(p, kinds) for p in proto.pieces]
        self.lengths = np.array([len(s) for s in surface], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.surfaces = np.frombuffer(b"".join(surface), np.uint8)

    def _independent_runs(self) -> re.Pattern:
        """A pattern that cuts texts where no piece can span the cut.

        All paths meet at such a boundary, so runs are encoded alone and remembered.  Most
        vocabularies allow a cut before blanks, many also between letters and other characters.
        """
        odd = {c for p in self.ids for c in p if re.match(r"[^\W\d_]", c) and not c.isalpha()}
        odd = re.escape("".join(sorted(odd)))
        letter, other = rf"[^\W\d_{odd}]", rf"(?:[^\w{SPACE}]|[\d_{odd}])"
        inner = [p.lstrip(SPACE) for p in self.ids]
        if any(SPACE in p for p in inner):
            return re.compile("(?s).+")
        if any(re.search(f"{letter}{other}|{other}{letter}", p) for p in inner):
            return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        return re.compile(f"(?s){SPACE}*(?:{letter}+|{other}+)|{SPACE}+")

    @staticmethod
    def _surface(piece, kinds) -> bytes:
        if piece.type == kinds.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == kinds.CONTROL:
            return b""
        if piece.type == kinds.UNKNOWN:
            return " ⁇ ".encode()
        return piece.piece.replace(SPACE, " ").encode()

    def _merge(self, text: str, down_to: int = 1) -> list[str]:
        """Apply merges to a short text, best score first, then leftmost, until ``down_to`` parts are left."""
        parts = list(text)
        while len(parts) > down_to:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.ids.get(parts[i] + parts[i + 1])
                if found is not None and (best is None or self.scores[found] > best):
                    best, at = self.scores[found], i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merges keep two neighbouring pieces as they are.

        Merges run from high to low scores.  Undoing them from the last one back shows
        every pair that ever met at the boundary; had one of those scored higher than the
        merge undone next to it, it would have been merged first.
        """
        if left[-1] == SPACE == right[0]:  # pieces of blanks share one score, so their order differs
            known = self._merge(left + right) == [left, right]
        else:
            known, x, y = left + right not in self.ids, left, right
            while known and (len(x) > 1 or len(y) > 1):
                end_x = self.scores[self.ids[x]] if len(x) > 1 else 1.0
                end_y = self.scores[self.ids[y]] if len(y) > 1 else 1.0
                undo_x = len(y) == 1 or len(x) > 1 and end_x < end_y
                if undo_x:
                    x = self.halves[x][1]
                else:
                    y = self.halves[y][0]
                met = self.ids.get(x + y)
                if met is not None:
                    known = self.scores[met] <= end_x if undo_x else self.scores[met] < end_y
        self.pairs += 1
        if self.pairs > _KNOWN_PAIRS:
            self.apart.clear()
            self.pairs = 1
        self.apart[left][right] = known
        return known

    def segment(self, text: str) -> Iterator[list[str]]:
        """The pieces of a normalised text, in lists, each as soon as it is certain."""
        longest, extend, n = self.longest, self._extend_merged if self.kind == _BPE else self._extend_scored, len(text)
        # for each position in the window, the last piece of its best path and the path's score
        last, score, done, end = {0: ""}, {0: 0.0}, 0, 0
        while done < n:
            begin, end = end + 1, min(n, end + longest)
            extend(text, begin, end, done, last, score)
            meet = end
            if end < n:
                # paths that can still grow end less than a piece's length back: follow them to where they meet
                front = set(range(max(done, end - longest + 1), end + 1))
                while len(front) > 1:
                    latest = max(front)
                    front.remove(latest)
                    front.add(latest - len(last[latest]))
                meet = front.pop()
            path, at = [], meet
            while at > done:
                piece = last[at]
                path.append(piece)
                at -= len(piece)
            path.reverse()
            yield path
            if meet < n:
                last = {p: x for p, x in last.items() if p >= meet}
                score = {p: x for p, x in score.items() if p >= meet}
            done = meet

    def _extend_merged(self, text: str, begin: int, stop: int, done: int, last: dict[int, str], score: dict[int, float]) -> None:
        made, apart, longest = self.made, self.apart, self.longest
        for end in range(begin, stop + 1):
            # only one piece fits, and most pieces are short
            for start in range(end - 1, (end - longest if end - longest > done else done) - 1, -1):
                part = text[start:end]
                if part in made or start + 1 == end:
                    before = last[start]
                    if before:
                        fits = apart[before].get(part)
                        if fits is None:
                            fits = self._stay_apart(before, part)
                        if not fits:
                            continue
                    last[end] = part
                    break

    def _extend_scored(self, text: str, begin: int, stop: int, done: int, last: dict[int, str], score: dict[int, float]) -> None:
        for end in range(begin, stop + 1):
            for start in range(max(done, end - self.longest), end):
                part = text[start:end]
                found = self.ids.get(part)
                if found is not None or start + 1 == end:
                    total = score[start] + (self.unknown_score if found is None else self.scores[found])
                    if end not in score or total > score[end]:
                        score[end], last[end] = total, part

    def _short(self, run: str) -> list[str]:
        """The pieces of a run that fits into one window: the same search, with nothing to commit early."""
        last, path, at = {0: ""}, [], len(run)
        self._extend_merged(run, 1, at, 0, last, {})
        while at:
            piece = last[at]
            path.append(piece)
            at -= len(piece)
        path.reverse()
        return path

    def _encode(self, run: str) -> bytes:
        if self.kind == _BPE and len(run) <= self.longest:
            paths = [self._short(run)]
        else:
            paths = self.segment(run)
        out = array("i")
        for path in paths:
            try:
                out.extend([self.ids[piece] for piece in path])
            except KeyError:
                self._spell(path, out)
        return out.tobytes()

    def _spell(self, path: list[str], out: array) -> None:
        """Append the ids of pieces of which some are not in the vocabulary."""
        for piece in path:
            found = self.ids.get(piece)
            if found is not None:
                out.append(found)
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.runs.findall(self.processor.normalize(text))))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of a column of ids; NULL stays NULL."""
        values = ids.flatten().to_numpy(zero_copy_only=False)
        lengths = self.lengths[values]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[values] - (ends - lengths), lengths) + np.arange(lengths.sum())
        data = self.surfaces[at].tobytes()
        edges = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(np.diff(_offsets(ids)))))]
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
        if self.dummy_prefix:
            texts = [t.removeprefix(" ") for t in texts]
        return pa.array([t if ok else None for t, ok in zip(texts, ids.is_valid().to_pylist())], pa.string())


def _offsets(ids: pa.ListArray) -> np.ndarray:
    lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.cumsum(lengths)))


_loaded: dict[bytes, Pieces] = {}


def load(model: bytes) -> Pieces:
    """The pieces of a serialised model, prepared once per worker."""
    if model not in _loaded:
        _loaded[model] = Pieces(model)
    return _loaded[model]


def _encode_batches(pieces: Pieces, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of texts, and whether they restore them, in small parts: decoding takes some 30 bytes for each byte of text."""
    for batch in slices(batches, "text", _SLICE):
        texts = batch.column("text").to_pylist()
        encoded = [b"" if t is None else pieces.encode(t) for t in texts]
        offsets = np.cumsum([0] + [len(e) // 4 for e in encoded]).astype(np.int32)
        missing = pa.array([t is None for t in texts])
        ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(encoded), np.int32), mask=missing)
        decoded = pieces.decode(ids).to_pylist()
        restored = pa.array([None if t is None else t == d for t, d in zip(texts, decoded)], pa.bool_())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, restored], ["doc_id", "ids", "restored"])


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text: (doc_id, ids, restored) for every row of docs.

    ``docs`` needs doc_id and text; ``model_file`` is a SentencePiece model on the
    machine that plans the job.  ids are what the model defines for the whole text;
    restored tells whether they decode to exactly that text.  A NULL text has NULL
    ids and NULL restored, an empty one no ids.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(load(model), batches)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text); NULL ids give a NULL text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), load(model).decode(part.column("ids"))], ["doc_id", "text"])

    ids = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return ids.mapInArrow(run, "doc_id long, text string")
