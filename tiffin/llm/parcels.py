"""Batch many small records for a shuffle: all records from one sender to one receiver form a single binary row."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tiffin.llm.buffers import Strings, find_run_starts

MESSAGE_SCHEMA = "receiver long, sender long, content binary"


@dataclass(frozen=True)
class MessageCodec:
    """Encodes and decodes messages of fixed-width NumPy records.

    ``compressed`` messages compress much better than in Spark's shuffle because similar bytes are stored together:
    first the leading ``text_bytes`` of every record, then the remaining bytes in column-major order.
    """

    record: np.dtype
    compressed: bool = False
    text_bytes: int = 0

    def records(self, **columns: np.ndarray) -> np.ndarray:
        """Build a structured array from one array per field."""
        records = np.empty(len(next(iter(columns.values()))), self.record)
        for name in self.record.names:
            records[name] = columns[name]
        return records

    def pack(self, records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
        """Serialize records into one ``MESSAGE_SCHEMA`` row per distinct receiver."""
        order = np.argsort(
            receivers.astype(np.min_scalar_type(receivers.max(initial=0))),
            kind="stable",
        )
        starts = find_run_starts(receivers[order])
        offsets = np.append(starts, len(order)) * self.record.itemsize
        payloads = Strings(records.take(order).view(np.uint8), offsets).to_arrow()
        if self.compressed:
            compress = zstandard.ZstdCompressor().compress
            payloads = pa.array(
                (compress(self._regrouped(payload.as_py())) for payload in payloads),
                pa.binary(),
            )
        addresses = {
            "receiver": receivers[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender),
        }
        return pa.table({**addresses, "content": payloads})

    def unpack(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize ``messages`` and return the records and the sender of each record."""
        payloads = messages["content"].combine_chunks()
        if self.compressed:
            decompress = zstandard.ZstdDecompressor().decompress
            payloads = pa.array(
                (self._restored(decompress(payload.as_py())) for payload in payloads),
                pa.binary(),
            )
        buffer = Strings.of(payloads)
        senders = np.repeat(
            messages["sender"].to_numpy(), buffer.lengths // self.record.itemsize
        )
        return buffer.data.view(self.record), senders

    def _regrouped(self, payload: bytes) -> bytes:
        rows = np.frombuffer(payload, np.uint8).reshape(-1, self.record.itemsize)
        return (
            rows[:, : self.text_bytes].tobytes()
            + rows[:, self.text_bytes :].T.tobytes()
        )

    def _restored(self, payload: bytes) -> bytes:
        num_records = len(payload) // self.record.itemsize
        texts, transposed = np.split(
            np.frombuffer(payload, np.uint8), [num_records * self.text_bytes]
        )
        return np.hstack(
            [
                texts.reshape(num_records, self.text_bytes),
                transposed.reshape(-1, num_records).T,
            ]
        ).tobytes()
