"""Visitor slots: a fixed 29-bit hash of a user id's decimal text.

The slot of an id folds ``h = (h * 25 + code(c)) mod 2^29`` over the characters
of its decimal text, from ``h = 0``. The visitor bitmap has one bit per slot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SEED = 25          # multiplier of the fold
SLOT_BITS = 29          # the bitmap has 2^29 slots
SLOT_MODULUS = 1 << SLOT_BITS


def visitor_slot(user_id, seed: int = SLOT_SEED, modulus: int = SLOT_MODULUS) -> Column:
    """Slot of ``user_id`` as a bigint, computed JVM-side with a higher-order fold."""
    c = F.col(user_id) if isinstance(user_id, str) else user_id
    chars = F.split(c.cast("string"), "")
    return F.aggregate(
        chars, F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * F.lit(seed) + F.ascii(ch).cast("bigint"), F.lit(modulus)),
    )
