"""Metadata and plain-text records derived from archived web responses.

Each WARC ``response`` record yields two new records that point back to it by
``WARC-Refers-To`` and keep its target address, date and payload digest: a
``metadata`` record with the response's status and HTTP headers, and a
``conversion`` record with the page's plain text.  Record ids are derived from
the source's id, so a repeated run gives the same records.

``record`` holds one uncompressed record's bytes.  A null or malformed record,
or one of another type, yields nothing; equal records yield equal derivatives.
A missing source header is left out of the new record.  Chunked and compressed
bodies are unpacked; one in an unknown encoding, such as ``br``, gives its
metadata record only.  Text is read in the character set that the headers or the
page name, else as UTF-8, with invalid bytes replaced.  Pages of any length take
time in proportion to it, broken ones too.  Other columns are kept beside each
derivative; one named like an added column is replaced by it.
"""

from __future__ import annotations

import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyline.llm.work import bound_batches

ADDED = T.StructType(
    [
        T.StructField("warc_type", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("warc_date", T.StringType()),
        T.StructField("source_digest", T.StringType()),
        T.StructField("block_digest", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("warc_record", T.BinaryType()),
    ]
)

# Elements without visible text, and elements that start a new line.
HIDDEN = {"script", "style", "head", "noscript", "template"}
BLOCKS = set("p div li ul ol h1 h2 h3 h4 h5 h6 tr table section article nav header footer blockquote pre br hr".split())

_NAME = re.compile(r"/?([a-z][a-z0-9]*)", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in HIDDEN}
_COMMENT_END = re.compile("-->")
_BLANK = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
# Python refuses to read decimal numbers of more than 4,300 digits.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{1000,};?")

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
# Pages that claim these mean the Windows code page, as browsers read them.
_WESTERN = {"iso-8859-1", "latin1", "latin-1", "us-ascii", "ascii"}
# Bytes of a page in which it may name its character set.
CHARSET_BYTES = 1024


def page_text(page: str) -> str:
    """The visible text of a page, one line per block element.

    One pass over the tags.  An end that was once not found is not looked for
    again, so a page full of unclosed comments or scripts costs no more than another.
    """
    shown, at, unclosed = [], 0, set()
    start = page.find("<")
    while start >= 0:
        found = _NAME.match(page, start + 1)
        if not found and page[start + 1 : start + 2] not in ("/", "!", "?"):
            start = page.find("<", start + 1)
            continue
        name = found[1].lower() if found else ""
        end = page.find(">", start) + 1
        if not end:
            break
        shown.append(page[at:start])
        hidden_until = None
        if page.startswith("<!--", start):
            name, hidden_until = "comment", _COMMENT_END
        elif page[start + 1] != "/":
            hidden_until = _ENDS.get(name)
        close = hidden_until.search(page, start + 4) if hidden_until and name not in unclosed else None
        if close:
            shown.append(" ")
            end = close.end()
        elif hidden_until:
            unclosed.add(name)
        elif name in BLOCKS:
            shown.append("\n")
        at = end
        start = page.find("<", at)
    shown.append(page[at:])
    text = html.unescape(_HUGE_REFERENCE.sub("\ufffd", "".join(shown)))
    return _LINES.sub("\n", _BLANK.sub(" ", text)).strip()


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; the body itself if it isn't chunked, as archives often store it joined."""
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at, at + 1000)
        size = body[at:end].partition(b";")[0].strip() if end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            # A body that was cut short keeps its chunks so far.
            return b"".join(parts) if parts and end < 0 else body
        length = int(size, 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 2 + length + 2


def inflated(body: bytes) -> bytes:
    """A gzip or deflate body unpacked, as far as it goes; the body itself if it isn't compressed."""
    for kind in (47, -15):  # with a gzip or zlib header, and bare
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(kind)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if parts:
            return b"".join(parts)
    return body


def body_text(headers: list[tuple[str, str]], body: bytes) -> str | None:
    """The characters of an HTTP body; None if its encoding is unknown."""
    named = {k.lower(): v for k, v in headers}
    if "chunked" in named.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    for encoding in reversed(named.get("content-encoding", "").lower().split(",")):
        if encoding.strip() in ("gzip", "x-gzip", "deflate"):
            body = inflated(body)
        elif encoding.strip() not in ("", "identity"):
            return None
    stated = _CHARSET.search(named.get("content-type", "")) or _CHARSET.search(body[:CHARSET_BYTES].decode("latin-1"))
    charset = stated[1].lower() if stated else "utf-8"
    try:
        return body.decode("cp1252" if charset in _WESTERN else charset, "replace")
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def split_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes] | None:
    """First line, headers and body of a WARC record or an HTTP message; None if there is no header end."""
    head, end, body = block.partition(b"\r\n\r\n")
    if not end:
        return None
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], body


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def derive(record: bytes | None) -> list[tuple]:
    """The rows of :data:`ADDED` for one record."""
    outer = split_headers(bytes(record)) if record else None
    if not outer or not outer[0].startswith("WARC/"):
        return []
    source = {k.lower(): v for k, v in outer[1]}
    if source.get("warc-type") != "response" or "warc-record-id" not in source:
        return []
    size = source.get("content-length", "")
    message = split_headers(outer[2][: int(size)] if size.isdigit() else outer[2])
    if not message:
        return []
    status, headers, body = message
    refers_to = source["warc-record-id"]
    about = "\r\n".join([f"http-status: {status}", *(f"http-header-{k.lower()}: {v}" for k, v in headers)])
    page = body_text(headers, body)
    made = [("metadata", "application/warc-fields", about + "\r\n")]
    if page is not None:
        made.append(("conversion", "text/plain; charset=utf-8", page_text(page)))
    rows = []
    for kind, media, content in made:
        raw = content.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
        payload = source.get("warc-payload-digest")
        named = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", refers_to),
            ("WARC-Target-URI", source.get("warc-target-uri")),
            ("WARC-Date", source.get("warc-date")),
            ("WARC-Source-Payload-Digest", payload),
            ("WARC-Block-Digest", digest(raw)),
            ("Content-Type", media),
            ("Content-Length", str(len(raw))),
        ]
        head = "".join(f"{k}: {v}\r\n" for k, v in named if v is not None)
        whole = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + raw + b"\r\n\r\n"
        rows.append((kind, record_id, refers_to, source.get("warc-target-uri"), source.get("warc-date"), payload, digest(raw), raw.decode(), whole))
    return rows


def derived_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Both derivatives of each response; every column but ``record`` and those named like an added one is kept."""
    bound_batches(responses.sparkSession)
    added = {name.lower() for name in ADDED.names}
    others = [f for f in responses.schema.fields if f.name != record and f.name.lower() not in added]
    schema = T.StructType(others + ADDED.fields)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.binary() if isinstance(f.dataType, T.BinaryType) else pa.string() for f in ADDED.fields]
        for batch in batches:
            rows, source = [], []
            for i, raw in enumerate(batch.column(0).to_pylist()):
                found = derive(raw)
                rows += found
                source += [i] * len(found)
            at = pa.array(source, pa.int64())
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(at) for c in batch.columns[1:]), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names
            )

    return responses.select(f"`{record}`", *[f"`{f.name}`" for f in others]).mapInArrow(build, schema)
