"""Reproducible randomness as pure column expressions.

``rand(seed)`` depends on how rows fall into partitions, so it cannot give the same
output on one executor and on a thousand.  Every draw here is instead a hash of the
seed, a purpose tag and the row's own coordinates (day, row number, key), which makes
generation a deterministic function of its inputs whatever the partitioning, and keeps
it JVM-side with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def _parts(parts) -> list[Column]:
    return [p if isinstance(p, Column) else F.lit(p) for p in parts]


def hash64(seed: int, *parts) -> Column:
    """64-bit hash of a seed and any number of columns or literals."""
    return F.xxhash64(F.lit(int(seed)), *_parts(parts))


def uniform(seed: int, *parts) -> Column:
    """A uniform double in the open interval (0, 1); never 0, so ``ln`` is safe."""
    bits = F.shiftrightunsigned(hash64(seed, *parts), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def uniform_index(u: Column, size) -> Column:
    """Uniform integer in [0, size) from a uniform ``u``."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    return F.least(F.floor(u * size_col), size_col - 1).cast("bigint")


def standard_normal(seed: int, *parts) -> Column:
    """Standard normal draw by the Box-Muller transform over two independent uniforms."""
    u1 = uniform(seed, "normal-radius", *parts)
    u2 = uniform(seed, "normal-angle", *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def hex_id(pattern: str, seed: int, *parts) -> Column:
    """A fresh identifier in a profiled pattern.

    ``hash64`` gives 64 hex digits (SHA-256), ``uuid`` a version-4 UUID in 8-4-4-4-12
    form, and ``hash32`` or ``custom`` 32 hex digits (MD5).  Distinct inputs give
    distinct ids for all practical purposes.
    """
    material = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in _parts(parts)])
    if pattern == "hash64":
        return F.sha2(material, 256)
    digest = F.md5(material)
    if pattern == "uuid":
        variant_digits = F.array(*[F.lit(c) for c in "89ab"])
        variant = F.element_at(variant_digits, (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1)
        return F.concat(
            F.substring(digest, 1, 8), F.lit("-"),
            F.substring(digest, 9, 4), F.lit("-4"),
            F.substring(digest, 14, 3), F.lit("-"),
            variant, F.substring(digest, 18, 3), F.lit("-"),
            F.substring(digest, 21, 12),
        )
    return digest
