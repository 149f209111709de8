"""Synthetic identity fields as pure functions of (seed, locale, key).

One MD5 digest of ``seed|locale|key text`` feeds every field, so an identity never
depends on other keys, row order or partitioning, and no shuffle is needed to
attach it: each row computes its own. Name fields are indexes into a word list
(resolved by a join in :mod:`cleanstar.operators.identity`); the rest are formatted
here.

Licence plates of integer keys come from an affine permutation of the key modulo
the number of plates, so keys closer than 175,760,000 apart never share a plate;
other keys hash to a plate and may collide.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PLATE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PLATE_SPACE = 26**3 * 10**4
_CANONICAL_INTEGER = r"^-?(0|[1-9][0-9]{0,17})\z"


@dataclass(frozen=True)
class IdentityKeying:
    """Seed and locale that make identities repeatable."""

    seed: int = 42
    locale: str = "en_US"

    def plate_affine(self) -> tuple[int, int]:
        """Multiplier coprime to the plate space, and offset, both derived from the seed."""
        material = hashlib.sha256(f"plate|{self.seed}".encode()).digest()
        multiplier = int.from_bytes(material[:8], "big") % PLATE_SPACE
        multiplier |= 1
        while multiplier % 5 == 0 or multiplier % 13 == 0 or multiplier < 1000:
            multiplier += 2
        offset = int.from_bytes(material[8:16], "big") % PLATE_SPACE
        return multiplier, offset


def key_text(key: Column) -> Column:
    return key.cast("string")


def identity_digest(key: Column, keying: IdentityKeying) -> Column:
    """Hex MD5 of seed, locale and key text; null for a null key."""
    text = key_text(key)
    material = F.concat_ws("|", F.lit(str(keying.seed)), F.lit(keying.locale), text)
    return F.when(text.isNotNull(), F.md5(material))


def digest_slice(digest: Column, start: int, length: int = 8) -> Column:
    """Hex digits ``start .. start+length-1`` (1-based) of the digest as a non-negative bigint."""
    return F.conv(F.substring(digest, start, length), 16, 10).cast("bigint")


def name_index(digest: Column, field_slot: int, list_size: int) -> Column:
    """Position in a word list of ``list_size`` entries, for name field 0 or 1."""
    return F.pmod(digest_slice(digest, 1 + 8 * field_slot), F.lit(list_size))


def _padded(number: Column, width: int) -> Column:
    """A number of at most ``width`` digits with leading zeros."""
    return F.lpad(number.cast("string"), width, "0")


def zip_code(digest: Column) -> Column:
    """Five ASCII digits; null for a null digest."""
    return F.when(digest.isNotNull(), _padded(F.pmod(digest_slice(digest, 17), F.lit(100000)), 5))


def ssn_number(digest: Column) -> Column:
    """The number that a social security number is made from."""
    return digest_slice(digest, 25)


def ssn(v: Column) -> Column:
    """``NNN-NN-NNNN`` with area 001-899 except 666, group 01-99, serial 0001-9999; null for null."""
    area = F.pmod(v, F.lit(898)) + 1
    area = F.when(area >= 666, area + 1).otherwise(area)
    group = F.pmod(F.floor(v / 898), F.lit(99)) + 1
    serial = F.pmod(F.floor(v / (898 * 99)), F.lit(9999)) + 1
    return F.when(v.isNotNull(), F.concat_ws("-", _padded(area, 3), _padded(group, 2), _padded(serial, 4)))


def licence_plate(index: Column) -> Column:
    """``AAA-9999``, by the number of the plate; null for null."""
    letters = F.floor(index / 10**4)
    digits = F.pmod(index, F.lit(10**4))

    def letter(position: Column) -> Column:
        return F.substring(F.lit(PLATE_LETTERS), (position + 1).cast("int"), 1)

    return F.concat(
        letter(F.pmod(F.floor(letters / 676), F.lit(26))),
        letter(F.pmod(F.floor(letters / 26), F.lit(26))),
        letter(F.pmod(letters, F.lit(26))),
        F.lit("-"),
        _padded(digits, 4),
    )


def plate_number(key: Column, digest: Column, keying: IdentityKeying) -> Column:
    """The number of a key's plate: a permutation of the key for integer keys, a hash otherwise."""
    text = key_text(key)
    multiplier, offset = keying.plate_affine()
    as_integer = F.when(text.rlike(_CANONICAL_INTEGER), text.try_cast("bigint"))
    permuted = F.pmod(
        F.lit(multiplier) * F.pmod(as_integer, F.lit(PLATE_SPACE)) + F.lit(offset), F.lit(PLATE_SPACE)
    )
    hashed = F.pmod(digest_slice(digest, 2, 15), F.lit(PLATE_SPACE))
    return F.when(digest.isNotNull(), F.coalesce(permuted, hashed))
