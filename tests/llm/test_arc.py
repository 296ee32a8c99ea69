"""Tests that the ARC reader recovers from corrupt records without rereading a compressed file."""

import gzip
import io
import random

from barriolens.llm import arc


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def test_gzip_file_with_wrong_record_lengths_is_decompressed_once(monkeypatch):
    # Synthetic data: every other record declares a length that is two bytes too short.
    blocks = [
        random.Random(seed).randbytes(20_000).hex().encode() for seed in range(40)
    ]
    header = b"http://example.org/ 192.0.2.1 20040101000000 text/plain %d\n"
    records = [
        header % (len(block) - i % 2 * 2) + block + b"\n"
        for i, block in enumerate(blocks)
    ]
    content = b"".join(map(gzip.compress, records))
    file = ByteCountingFile(content)
    monkeypatch.setattr(arc, "opened", lambda _: gzip.GzipFile(fileobj=file))
    parsed = list(arc.arc_records(content))
    assert [record.block for record in parsed[::2]] == blocks[::2]
    assert {segment.reason for segment in parsed[1::2]} == {
        "block does not end at its declared length"
    }
    assert [record.offset for record in parsed] == [
        i * len(records[0]) for i in range(40)
    ]
    assert file.bytes_read == len(content)
