"""Token files: documents' token ids packed into the fewest bits that the
vocabulary needs, in blocks whose offsets let any document be read alone.

A file holds its blocks, then an Arrow stream with every document's id and the
position where its tokens end, then for every block the position where its
tokens end and its first byte, then a trailer that says where all that begins.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meteolake.config import checkpoint_root
from meteolake.llm.storage import bound_batches, written

#: Ids after which a block ends.
BLOCK_IDS = 1 << 16
#: Characters of a long text split at a time, and words after which their ids are looked up.
SLICE_CHARS, UNITS_HELD = 1 << 18, 1 << 15
#: Characters of the distinct words whose ids a worker remembers, and 32 for each word.
CACHE_CHARS = 1 << 26

_TRAILER = struct.Struct("<QQQB7s")  # first byte of documents and of blocks, number of blocks, bits of an id, mark
_MARK = b"TOKENS1"

# A byte-level vocabulary merges within words only.  A blank before a word
# belongs to it, other white space stands alone.  U+001C to U+001F are no white space here.
# Punctuation after Latin letters starts a word of its own, so that fewer words differ.
_WORD = r"[\S\x1c-\x1f]"
_BLANK = r"[^\S\x1c-\x1f]"
_UNITS = re.compile(rf" ?[a-zA-ZÀ-ÖØ-öø-ɏ]+(?=[.,;:!?()])| ?{_WORD}+|{_BLANK}+(?!{_WORD})|{_BLANK}+")
_CUT = re.compile(rf" {_WORD}")


class Codec:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once."""

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.newline = self._encode("\n")
        self._forget()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.first, self.count = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.ids, self.used, self.chars = np.zeros(4096, np.uint32), 0, 0

    def _learn(self, units: list[str]) -> None:
        """Remember the ids of new units.  Words are encoded in one go, a line each."""
        words = [x for x in units if not x.isspace()]
        blanks = [x for x in units if x.isspace()]
        ids = [self._encode("\n".join(words))] if words else []
        ends = np.flatnonzero(ids[0] == self.newline[0]) if words else np.zeros(0, np.int64)
        first = np.r_[0, ends + 1] if words else ends
        count = np.diff(np.r_[first, len(ids[0]) + 1]) - 1 if words else ends
        for blank in blanks:
            ids.append(self._encode(blank))
            first, count = np.r_[first, sum(map(len, ids[:-1]))], np.r_[count, len(ids[-1])]
        ids, known = np.concatenate(ids), len(self.places)
        while known + len(units) > len(self.first):
            self.first, self.count = np.concatenate([self.first] * 2), np.concatenate([self.count] * 2)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids] * 2)
        self.first[known : known + len(units)] = first + self.used
        self.count[known : known + len(units)] = count
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.places.update(zip(words + blanks, range(known, known + len(units)), strict=True))
        self.chars += sum(map(len, units)) + 32 * len(units)

    def _look_up(self, units: list[str], ends: list[int]) -> Iterator[tuple[np.ndarray, bool]]:
        """Ids of the units up to each of ``ends``, where a text ends, and of those after."""
        if self.chars > CACHE_CHARS:
            self._forget()
        new = set(units).difference(self.places)
        if new:
            self._learn(list(new))
        place = np.fromiter(map(self.places.__getitem__, units), np.int64, len(units))
        count = self.count[place]
        after = np.r_[0, np.cumsum(count)]
        ids = self.ids[np.repeat(self.first[place] - after[:-1], count) + np.arange(after[-1])]
        at = 0
        for end in after[ends].tolist():
            yield ids[at:end], True
            at = end
        if at < len(ids):
            yield ids[at:], False

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, bool]]:
        """Ids of texts, as the tokenizer gives them for each whole text, in
        parts that tell whether a text ends with them."""
        units, ends = [], []
        for text in texts:
            at = 0
            while at < len(text):
                cut = _CUT.search(text, at + SLICE_CHARS) if len(text) - at > SLICE_CHARS else None
                to = cut.start() if cut else len(text)
                units += _UNITS.findall(text, at, to)
                at = to
                if len(units) > UNITS_HELD:
                    yield from self._look_up(units, ends)
                    units, ends = [], []
            ends.append(len(units))
        yield from self._look_up(units, ends)


@lru_cache(maxsize=1)
def codec(model: str) -> Codec:
    return Codec(model)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of every id, one after the other, lowest bit first."""
    wide = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(wide, bitorder="little").tobytes()


def unpack(data: bytes, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` put into ``data``."""
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes one token file."""

    def __init__(self, path: str, bits: int):
        files, place = fs.FileSystem.from_uri(path)
        files.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self.out, self.bits = files.open_output_stream(place), bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.blocks: list[tuple[int, int]] = []
        self.ends: list[int] = []

    def add(self, ids: np.ndarray) -> None:
        """Add ids to the present document."""
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._end_block()

    def end_document(self) -> None:
        self.ends.append(self.n_ids)

    def _end_block(self) -> None:
        if self.n_waiting:
            self.blocks.append((self.n_ids, self.out.tell()))
            self.out.write(pack(np.concatenate(self.waiting), self.bits))
            self.waiting, self.n_waiting = [], 0

    def close(self, keys: pa.ChunkedArray) -> None:
        """Write the index; ``keys`` are the documents' ids."""
        self._end_block()
        documents = self.out.tell()
        index = pa.table({"id": keys, "end": pa.array(self.ends, pa.int64())})
        with pa.ipc.new_stream(self.out, index.schema) as stream:
            stream.write_table(index)
        blocks = self.out.tell()
        self.out.write(np.array(self.blocks, "<i8").tobytes())
        self.out.write(_TRAILER.pack(documents, blocks, len(self.blocks), self.bits, _MARK))
        self.out.close()


class TokenFile:
    """Reads any range of a token file."""

    def __init__(self, path: str):
        files, place = fs.FileSystem.from_uri(path)
        self.data = files.open_input_file(place)
        size = self.data.size()
        documents, blocks, n_blocks, self.bits, mark = _TRAILER.unpack(self.data.read_at(_TRAILER.size, size - _TRAILER.size))
        if mark != _MARK:
            raise ValueError(f"{path} is no token file")
        index = pa.ipc.open_stream(self.data.read_at(blocks - documents, documents)).read_all()
        self.keys, self.doc_ends = index.column("id"), index.column("end").to_numpy()
        table = np.frombuffer(self.data.read_at(16 * n_blocks, blocks), "<i8").reshape(-1, 2)
        self.block_ends, self.offsets = table[:, 0], np.r_[table[:, 1], documents]
        self.last, self.last_ids = -1, np.zeros(0, np.uint32)

    def _block(self, k: int) -> np.ndarray:
        if k != self.last:
            n = int(self.block_ends[k] - (self.block_ends[k - 1] if k else 0))
            data = self.data.read_at(int(self.offsets[k + 1] - self.offsets[k]), int(self.offsets[k]))
            self.last, self.last_ids = k, unpack(data, n, self.bits)
        return self.last_ids

    def ids(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Ids from position ``start`` up to ``end``, in parts of at most a block."""
        k = int(np.searchsorted(self.block_ends, start, "right"))
        while start < end:
            ids, before = self._block(k), int(self.block_ends[k - 1]) if k else 0
            yield ids[start - before : end - before]
            start, k = int(self.block_ends[k]), k + 1

    def documents(self) -> Iterator[tuple[object, int, int]]:
        """Id, first position and end of every document."""
        ends = self.doc_ends.tolist()
        return zip(self.keys.to_pylist(), [0, *ends[:-1]], ends, strict=True)


def _write_part(batches: Iterator[pa.RecordBatch], model: str, folder: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write the documents of one task to a file of its own and tell its name.
    A repeated task writes another file, so only files named here count."""
    out, keys, encoder, end = None, [], codec(model), np.array([end_id], np.uint32)
    part = TaskContext.get().partitionId()
    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
    for batch in batches:
        if out is None:
            out = TokenWriter(path, encoder.bits)
        keys.append(batch.column(0))
        for ids, ends in encoder.encode(text or "" for text in batch.column(1).to_pylist()):
            out.add(ids)
            if ends:
                out.add(end)
                out.end_document()
    if out is not None:
        out.close(pa.chunked_array(keys))
        row = {"part": [part], "path": [path], "n_documents": [len(out.ends)], "n_tokens": [out.n_ids]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("part", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64())]))


def write_tokens(docs: DataFrame, model: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write their ids, in order of document ids, to
    token files in a new folder under the shared checkpoint folder.

    ``model`` is the JSON text of a byte-level BPE tokenizer.  Every document
    ends with ``end_id``; a null or empty text has nothing else.  Long texts
    are encoded in parts, with the ids that the whole would give.  Repeated
    ids stay apart, in the order of the table; null ids come first.

    Returns the files: ``part`` (their order), ``path``, ``n_documents``,
    ``n_tokens`` and ``start``, the number of ids in all files before.  An
    empty table gives no files.  Files in the folder that the result doesn't
    name are left from tasks that were repeated.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/meteolake-llm/token-files-{uuid.uuid4().hex}"
    rows = bound_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("place"))
    ordered = rows.repartitionByRange("id", "place").sortWithinPartitions("id", "place").select("id", "text")
    write = partial(_write_part, model=model, folder=folder, end_id=end_id)
    files = written(ordered.mapInArrow(write, "part int, path string, n_documents long, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _read_files(batches: Iterator[pa.RecordBatch], value: Callable[[Iterator[np.ndarray]], object], value_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """(path, start) to one row for each document: its id, the number of ids
    before it and of its own, and what ``value`` makes of them."""
    for batch in batches:
        for path, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            file, rows, size = TokenFile(path), [], 0
            types = [file.keys.type, pa.int64(), pa.int64(), value_type]
            for key, start, end in file.documents():
                rows.append((key, before + start, end - start, value(file.ids(start, end))))
                size += end - start
                if size > 1 << 20 or end == file.doc_ends[-1]:
                    columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "start", "n_tokens", "value"])
                    rows, size = [], 0


def _checksum(parts: Iterator[np.ndarray]) -> int:
    crc = 0
    for ids in parts:
        crc = zlib.crc32(ids.tobytes(), crc)
    return crc


def read_tokens(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """Every document in the files that ``write_tokens`` returned: its id,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``tokens``."""
    read = partial(_read_files, value=lambda parts: np.concatenate(list(parts)).astype(np.int32), value_type=pa.list_(pa.int32()))
    rows = files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, f"id {id_type}, start long, n_tokens long, value array<int>")
    return rows.withColumnsRenamed({"id": id_col, "value": "tokens"})


def check_tokens(files: DataFrame, id_type: str = "long", id_col: str = "doc_id") -> DataFrame:
    """The same, with ``ids_crc32`` in place of the tokens: the checksum of
    the document's ids as little-endian 32-bit integers."""
    read = partial(_read_files, value=_checksum, value_type=pa.int64())
    rows = files.select("path", "start").repartition(max(1, files.count())).mapInArrow(read, f"id {id_type}, start long, n_tokens long, value long")
    return rows.withColumnsRenamed({"id": id_col, "value": "ids_crc32"})
