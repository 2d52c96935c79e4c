"""64-bit character sketches of a text, and bitmasks under which similar sketches are guaranteed to collide.

The masks are the covering construction of Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

import random
from functools import cache
from itertools import pairwise
from typing import NamedTuple

_BITS = 64
# Maps the second occurrence of a lower-case letter to the upper-case range, whose bits are rarely set.
_REPEAT_STRIDE = 29
_PAIR_STRIDE = 27
_SPACE = ord(" ")
# Below this radius, a non-nested family retains well over half of the bits, which short texts need.
_MIN_NESTED_RADIUS = 3


class Sketch(NamedTuple):
    """A compact summary of a text for use in the join. It does not depend on word order.

    ``letters`` has one bit per character occurrence, so one edit changes at most one bit. ``pairs``
    has one bit per character bigram: a deletion clears at most two, and an insertion at most one.
    """

    span: int
    letters: int
    pairs: int

    @classmethod
    def of(cls, text: str) -> "Sketch":
        codes = list(map(ord, text))
        letters = pairs = bit = 0
        for previous, code in pairwise([None, *sorted(codes)]):
            bit = (bit + _REPEAT_STRIDE if code == previous else code) % _BITS
            letters |= 1 << bit
        for previous, code in pairwise([_SPACE, *codes, _SPACE]):
            pairs |= 1 << (previous * _PAIR_STRIDE + code) % _BITS
        return cls(len(text), _signed(letters), _signed(pairs))


@cache
def covering_masks(radius: int, budget: int, nested: bool = False) -> tuple[int, ...]:
    """Return masks such that any set of ``radius`` bits is cleared by at least one of them.

    With more masks, each retains more bits and yields fewer false positives. If a single family exceeds
    ``budget``, the bits are partitioned into groups with smaller families: by the pigeonhole principle,
    some group gets no more than its share of the differing bits.

    A ``nested`` family is a subset of the families for larger radii, as long as those fit the budget without
    partitioning. A text that needs several of them then only needs the masks of the largest.
    """
    for num_groups in range(1, radius + 2):
        slot_groups = [slot % num_groups for slot in range(radius + 1)]
        if (
            sum(2 ** slot_groups.count(group) - 1 for group in range(num_groups))
            <= budget
        ):
            break
    masks = set()
    nested = nested and num_groups == 1 and radius >= _MIN_NESTED_RADIUS
    for group in range(num_groups):
        bits = [
            bit for bit in range(_BITS) if slot_groups[bit % len(slot_groups)] == group
        ]
        masks.update(_build_mask_family(bits, slot_groups.count(group), nested))
    return tuple(sorted(map(_signed, masks)))


def _build_mask_family(bits: list[int], dimension: int, nested: bool) -> list[int]:
    """Assign each bit a binary vector and build one mask per normal.

    Any set of fewer than ``dimension`` vectors has a common normal, whose mask clears all of their bits.
    """
    rng = random.Random(0 if nested else dimension)
    # A normal only reads a vector's low-order bits. Storing the bit index there keeps them uniform in any dimension.
    vectors = [rng.getrandbits(_BITS) * _BITS + bit for bit in bits] if nested else []
    while len(vectors) < len(bits):
        vectors += rng.sample(
            range(1, 2**dimension), min(2**dimension - 1, len(bits) - len(vectors))
        )
    return [
        sum(
            1 << bit
            for bit, vector in zip(bits, vectors, strict=True)
            if (vector & normal).bit_count() % 2
        )
        for normal in range(1, 2**dimension)
    ]


def _signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)
