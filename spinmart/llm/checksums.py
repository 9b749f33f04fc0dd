"""Checksum validation for tokens and account numbers."""

from __future__ import annotations

import hashlib
import string
import zlib

# Standard encoding alphabets, ordered by digit value, and the Bech32 generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def passes_crc32(token: str) -> bool:
    """Check that the last six characters of `prefix_body` encode the remaining body's CRC-32."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def passes_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the start of the payload's double SHA-256."""
    value = _decode_base_n(token, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def passes_bech32(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    hrp = prefix.encode()
    checksum = 1
    for value in (
        *(c >> 5 for c in hrp),
        0,
        *(c & 31 for c in hrp),
        *map(BECH32.index, data),
    ):
        overflow = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (overflow >> bit & 1)
    return checksum == 1


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the mod-97 checksum of an IBAN. The input must not contain spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
