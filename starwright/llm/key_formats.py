"""Detectors for binary private key formats and signed tokens.

Each detector parses the full structure, so random bytes, public keys, certificates and truncated keys are rejected.
"""

from __future__ import annotations

import base64
import json
import re

_INTEGER, _SEQUENCE = 0x02, 0x30
# Hex-encoded tags of the elements in a private key's outer DER sequence.
_DER_PRIVATE_KEY_LAYOUTS = re.compile(
    r"""
      (02){9}(30)?       # PKCS #1 RSA
    | (02){6}            # DSA
    | 0204(a0)?(a1)?     # SEC 1 elliptic curve
    | 023004(a0)?(81)?   # PKCS #8
    | 0230(30)?          # PKCS #12
    """,
    re.VERBOSE,
)
# OID prefixes of password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Maps the first byte of an OpenPGP secret-key packet to the width of its length field (old packet format only).
_PGP_SECRET_KEY_TAGS = {0x94: 1, 0x95: 2, 0x96: 4, 0xC5: None}
_PGP_KEY_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
_SIGNING_ALGORITHM = re.compile(
    r"(HS|RS|PS|ES)(256|384|512)|ES256K|EdDSA|Ed25519|Ed448"
)
_MIN_SIGNATURE_CHARACTERS = 16


class _MalformedKeyError(ValueError):
    """Raised when a length field points past the end of the data."""


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, dropping any incomplete trailing byte."""
    trimmed = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(trimmed + "==")


def may_start_private_key(data: bytes) -> bool:
    """Check whether the first byte could start a private key, so callers can avoid needless decoding."""
    return data[0] in (_SEQUENCE, _OPENSSH_MAGIC[0], *_PGP_SECRET_KEY_TAGS)


def private_key_size(data: bytes) -> int:
    """Return the byte length of the DER, OpenSSH or OpenPGP private key at the start of ``data``, or 0 if absent."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _openssh_key_size(data)
        return (
            _pgp_key_size(data)
            if data[0] in _PGP_SECRET_KEY_TAGS
            else _der_key_size(data)
        )
    except (_MalformedKeyError, IndexError):
        return 0


def count_jwt_parts(parts: list[str]) -> int:
    """Return how many of the dot-separated ``parts`` form a JWT: 3 if signed, 5 if encrypted, otherwise 0."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return 0
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return 0
    if "enc" in header:
        return 5 if len(parts) >= 5 and all(parts[2:5]) else 0
    return (
        3
        if _SIGNING_ALGORITHM.fullmatch(header["alg"])
        and len(parts[2]) >= _MIN_SIGNATURE_CHARACTERS
        else 0
    )


def _read_bytes(data: bytes, start: int, length: int) -> bytes:
    if start + length > len(data):
        raise _MalformedKeyError
    return data[start : start + length]


def _number(data: bytes, start: int, width: int) -> int:
    return int.from_bytes(_read_bytes(data, start, width), "big")


def _der_element(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Parse the DER element at ``start`` and return its tag, content and end offset."""
    tag = data[start]
    length = data[start + 1]
    start = start + 2
    if length > 0x80:
        length, start = _number(data, start, length - 0x80), start + length - 0x80
    return tag, _read_bytes(data, start, length), start + length


def _der_children(content: bytes) -> list[tuple[int, bytes]]:
    children, offset = [], 0
    while offset < len(content):
        tag, value, offset = _der_element(content, offset)
        children.append((tag, value))
    return children


def _der_key_size(data: bytes) -> int:
    tag, content, size = _der_element(data, 0)
    if tag != _SEQUENCE:
        return 0
    children = _der_children(content)
    layout = bytes(tag for tag, _ in children).hex()
    nested = [_der_children(value) for tag, value in children if tag == _SEQUENCE]
    if layout == "3004":
        return size if nested[0][0][1].startswith(_PASSWORD_SCHEMES) else 0
    has_version = children[0] in [(_INTEGER, bytes([version])) for version in range(4)]
    return size if has_version and _DER_PRIVATE_KEY_LAYOUTS.fullmatch(layout) else 0


def _openssh_key_size(data: bytes) -> int:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + len(_read_bytes(data, offset + 4, _number(data, offset, 4)))
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_keys = _number(data, offset, 4)
    return skip_strings(offset + 4, num_keys + 1) if num_keys else 0


def _pgp_key_size(data: bytes) -> int:
    if width := _PGP_SECRET_KEY_TAGS[data[0]]:
        start, length = 1 + width, _number(data, 1, width)
    elif data[1] < 192:
        start, length = 2, data[1]
    elif data[1] < 224:
        start = 3
        length = (data[1] - 192 << 8) + data[2] + 192
    else:
        start, length = 6, _number(data, 2, 4)
    body = _read_bytes(data, start, length)
    version, algorithm = body[0], body[5]
    if version == 6:
        public_end = 10 + _number(body, 6, 4)
    elif algorithm in (18, 19, 22):  # Elliptic curve OID, which starts with 1.2 or 1.3.
        public_end = 7 + body[6] if body[7] in (0x2A, 0x2B) else length
    else:  # Multiprecision integer (MPI), prefixed with its bit length.
        num_bits = _number(body, 6, 2)
        public_end = (
            8 + (num_bits + 7) // 8
            if body[8].bit_length() == (num_bits - 1) % 8 + 1
            else length
        )
    return (
        start + length
        if version in (4, 6)
        and algorithm in _PGP_KEY_ALGORITHMS
        and public_end < length
        else 0
    )
