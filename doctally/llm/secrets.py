r"""Credentials in texts: pattern matches, and encoded keys confirmed by their structure.

Long runs of base64 or hexadecimal digits are mostly harmless.  A run is only
reported as a key when its bytes decode to a private key: nested DER lengths
that fit exactly with the fields of a known key format, or the length-prefixed
fields of an OpenSSH key.  Between BEGIN and END marks, lines may be indented,
quoted or divided by a written-out ``\n``, as in YAML and JSON files.  A dotted
token is only reported when its first part decodes to a JSON header that names a
signing algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern, group whose length counts, and its least length.  Quantifiers take whole runs, so a short run is dropped whole.
PATTERNS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        2, 8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Lower-case text that every match of a slow pattern holds.
_HINTS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}
#: All kinds, in the order in which spans with the same start are listed.
KINDS = (*PATTERNS, "private_key", "signed_token")

_MARKED = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([^-]*)-----END ")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
#: A written-out line end, or digits of base64 with their padding.
_PIECE = re.compile(r"\\+[nrt]|[A-Za-z0-9+/_-]+={0,2}")
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2}){32,}")
#: Only starts where a run of its characters starts, so that a long run is read once.
_DOTTED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,}+)\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and kind; null and empty texts have none."""
    if not text:
        return []
    lower = text.lower()
    spans = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind not in _HINTS or any(h in lower for h in _HINTS[kind]):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if len(m[group]) >= least]
    marked = [m.span(1) for m in _MARKED.finditer(text)]
    bare = [m.span() for m in _ENCODED.finditer(_blanked(text, marked))]
    spans += [("private_key", *span) for span in (_encoded_key(text, *s) for s in marked + bare) if span]
    spans += [("private_key", *m.span()) for m in _HEX.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    spans += [("signed_token", *m.span()) for m in _DOTTED.finditer(text) if is_token_header(_from_base64(m[1]))]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _blanked(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` with spaces in place of ``spans``, which are in order."""
    parts, at = [], 0
    for start, end in spans:
        parts += [text[at:start], " " * (end - start)]
        at = end
    return "".join([*parts, text[at:]])


def _encoded_key(text: str, start: int, end: int) -> tuple[int, int] | None:
    """Span of the private key whose base64 starts in ``text[start:end]`` and ends there with a line, else None.

    A DER key states its size, so lines after its last one do not count.
    """
    pieces = [m for m in _PIECE.finditer(text, start, end) if m[0][0] != "\\"]
    if not pieces:
        return None
    run = "".join(m[0].rstrip("=") for m in pieces)
    data = _from_base64(run[:-1] if len(run) % 4 == 1 else run)
    last = len(pieces) - 1
    if data[:1] == b"\x30" and len(data) > 6:
        more = data[1] & 0x7F if data[1] & 0x80 else 0
        size = 2 + more + (int.from_bytes(data[2 : 2 + more]) if more else data[1])
        digits = -(-size * 4 // 3)
        for last, piece in enumerate(pieces):
            digits -= len(piece[0].rstrip("="))
            if digits <= 0:
                break
        if digits:
            return None
        data = data[:size]
    return (pieces[0].start(), pieces[last].end()) if is_private_key(data) else None


def _from_base64(text: str) -> bytes:
    """Bytes of standard or URL-safe base64, with or without padding and line ends; none if it is neither."""
    digits = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4))
    except (binascii.Error, ValueError):
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER values that fill ``data`` exactly, else None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4 or at + digits > len(data):
                return None
            size, at = int.from_bytes(data[at : at + digits]), at + digits
        if at + size > len(data):
            return None
        fields.append((tag, data[at : at + size]))
        at += size
    return fields


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one whole private key: RSA, elliptic-curve, PKCS #8 or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        at, fields = len(b"openssh-key-v1\0"), 0
        while at + 4 <= len(data) and fields < 3:  # cipher, key derivation, its options
            at += 4 + int.from_bytes(data[at : at + 4])
            fields += 1
        return fields == 3 and at + 4 < len(data)
    outer = der_fields(data) if data[:1] == b"\x30" else None
    inner = der_fields(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or inner[0][0] != 0x02:
        return False
    tags, version = [tag for tag, _ in inner], int.from_bytes(inner[0][1])
    if version <= 1 and tags[:3] == [0x02, 0x30, 0x04]:  # algorithm and wrapped key
        algorithm = der_fields(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if version == 1 and tags[1:2] == [0x04]:
        return len(inner[1][1]) >= 16
    return version <= 1 and len(tags) >= 9 and set(tags[:9]) == {0x02}


def is_token_header(data: bytes) -> bool:
    """Whether ``data`` is a JSON object that names a signing algorithm."""
    if data[:1] != b"{":
        return False
    try:
        header = json.loads(data)
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secrets_column(text: Column) -> Column:
    """The secrets of each text: kind, and its span in code points with an exclusive end."""

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(span))

    return find.asNondeterministic()(text)
