"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

The model's compiled character map is applied by longest prefix, as the library does
before it encodes, and each byte of the result remembers where it came from. The
lengths of the library's pieces then project onto the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"  # stands for a space in pieces


class CharacterMap:
    """The compiled map of a model: a double-array trie of UTF-8 strings, and their replacements.

    Layout: four bytes with the trie's size, the trie as 32-bit units, and all
    replacements, each ended by a zero byte. A unit holds a label in its low byte,
    whether a value follows in bit 8, and the offset to its children above bit 9.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.texts = compiled[4 + size :]
        firsts = {k[0] for k in self._keys()} if self.units else set()
        # Where no mapped string can start, text is copied.
        self.starts = re.compile("[" + re.escape("".join(sorted(firsts))) + "]") if firsts else None

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def _keys(self) -> Iterator[str]:
        """First characters of all mapped strings."""
        work = [(self._offset(self.units[0]), b"")]
        while work:
            at, key = work.pop()
            for byte in range(1, 256):
                unit = self.units[at ^ byte] if at ^ byte < len(self.units) else 0
                if unit & 0x800000FF != byte:
                    continue
                longer = key + bytes([byte])
                try:
                    yield longer.decode()
                except UnicodeDecodeError:
                    work.append((at ^ byte ^ self._offset(unit), longer))

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped string that starts there."""
        node, found = self._offset(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[end]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit & 0x100:
                begin = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[begin : self.texts.index(b"\0", begin)]
        return found


class PieceCodec:
    """Encodes with a model's own library and maps pieces back to bytes of the text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules, self.suffix = proto.normalizer_spec, proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        # A byte piece stands for one byte; the end and other control pieces for none.
        plain = {1: lambda p: len(p.piece.encode()), 4: lambda p: len(p.piece.encode()), 6: lambda p: 1}
        self.length = np.array([plain.get(p.type, lambda p: 0)(p) for p in proto.pieces])
        self.unknown = self.library.unk_id()

    def _mapped(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text after the character map, and for each of its bytes the original one it came from."""
        data = text.encode()
        if self.map.starts is None:
            return data, np.arange(len(data) + 1)
        out, origin, done, before, char = [], [], 0, 0, 0
        for match in self.map.starts.finditer(text):
            before += len(text[char : match.start()].encode())
            char = match.start()
            if before < done or not (found := self.map.longest(data, before)):
                continue
            size, new = found
            out += [data[done:before], new]
            origin += [np.arange(done, before), np.full(len(new), before)]
            done = before + size
        out.append(data[done:])
        origin.append(np.arange(done, len(data) + 1))
        return b"".join(out), np.concatenate(origin)

    def normalised(self, text: str) -> tuple[bytes, np.ndarray]:
        """What the library encodes, and for each byte (and the end) where it begins in the original text."""
        data, origin = self._mapped(text)
        blank = np.frombuffer(data, np.uint8) == 0x20
        if self.rules.remove_extra_whitespaces:
            # Of several spaces the first stays; none at either end.
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            solid = np.flatnonzero(~blank)
            last = solid[-1] + 1 if len(solid) else 0
            keep[last:] = False
            data = np.frombuffer(data, np.uint8)[keep].tobytes()
            blank, origin = blank[keep], np.append(origin[:-1][keep], origin[last])
        if not data:
            return b"", origin[-1:]
        if self.rules.escape_whitespaces:
            origin = np.append(np.repeat(origin[:-1], np.where(blank, 3, 1)), origin[-1])
            data = data.replace(b" ", _SPACE.encode())
        if self.rules.add_dummy_prefix:
            mark = _SPACE.encode() if self.rules.escape_whitespaces else b" "
            if self.suffix:
                return data + mark, np.append(origin, np.full(len(mark), origin[-1]))
            return mark + data, np.append(np.full(len(mark), origin[0]), origin)
        return data, origin

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray]]:
        """Ids of each text with an end id, and where each piece ends in the text's UTF-8 bytes."""
        out = []
        for text, ids in zip(texts, self.library.encode(texts, add_eos=True, num_threads=1)):
            size = self.length[ids]
            if self.unknown in ids:  # as long as the text it stands for
                surface = [len(p.encode()) for p in self.library.encode(text, out_type=str)]
                size = np.array([*surface, 0])
            data, origin = self.normalised(text)
            ends = np.cumsum(size)
            if ends[-1] != len(data):
                raise ValueError(f"pieces cover {ends[-1]} of {len(data)} normalised bytes; user-defined symbols aren't supported")
            out.append((ids, origin[ends]))
        return out


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                ids, ends = zip(*codec.encode(part.column("text").to_pylist()))
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.concatenate([np.array(x, np.int32) for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(offsets, pa.array(flat)),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ends).astype(np.int32))),
                        pa.array(codec.library.decode(list(ids)), pa.string()),
                    ],
                    ["doc_id", "ids", "ends", "decoded"],
                )

    return encode


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids, ends, decoded)`` of each text under a SentencePiece model.

    ``ids`` are the library's, with an end id. Piece ``i`` stands for the bytes of the
    UTF-8 text from ``ends[i - 1]`` (0 for the first) to ``ends[i]``. ``decoded`` is
    the library's text for the ids. A null text counts as empty and has only the end
    id. The file is read once, by the caller's process. Every input row gives one row;
    other columns of ``docs`` are left out.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(_encode(model), "doc_id long, ids array<int>, ends array<int>, decoded string")
