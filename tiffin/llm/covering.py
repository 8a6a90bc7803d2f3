"""Hamming distance self-join using anchor points (Afrati et al., "Fuzzy Joins Using MapReduce", ICDE 2012).

The anchors are the codewords of a covering code, so every word is within the covering radius of its nearest anchor.
If two words differ in at most ``d`` bits, each is within the radius plus ``d`` of the other's nearest anchor. The
probe side replicates each word to all anchors within that distance, the build side assigns each word to its nearest
anchor only, and the two sides are joined on the anchor.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add, xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COVERING_RADIUS = 1

# Limits the broadcast offsets table to 637,393 rows: the 63-bit words with at most four bits set.
MAX_DISTANCE = 3

# Up to this many fingerprints per anchor on average, comparisons cost less than a longer code's extra replication.
MAX_MEAN_BUCKET_SIZE = 64


@dataclass(frozen=True)
class HammingCode:
    """A perfect code of ``2 ** order - 1`` bits: every word is a codeword or one bit away from exactly one.

    At distance 2, order 5 has 2**26 anchors and a replication factor of 156; order 6 has 2**57 and a factor of 652.
    """

    order: int

    @classmethod
    def suiting(cls, num_fingerprints: int) -> "HammingCode":
        """Choose the cheapest code for the number of distinct fingerprints. All codes produce the same pairs."""
        return cls(5) if num_fingerprints <= MAX_MEAN_BUCKET_SIZE << 26 else cls(6)

    @property
    def length(self) -> int:
        """The number of bits in a word."""
        return 2**self.order - 1

    def fold(self, fingerprint: Column) -> Column:
        """XOR-fold a 64-bit fingerprint to the code length. Folding never increases Hamming distance."""
        chunks = (
            F.shiftrightunsigned(fingerprint, shift)
            for shift in range(0, 64, self.length)
        )
        return reduce(Column.bitwiseXOR, chunks).bitwiseAND((1 << self.length) - 1)

    def syndrome(self, word: Column) -> Column:
        """Return the 1-based position of the bit where ``word`` differs from its nearest codeword, or 0 if none."""
        parity_masks = [
            sum(1 << bit for bit in range(self.length) if (bit + 1) >> i & 1)
            for i in range(self.order)
        ]
        return reduce(
            add,
            (
                F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << i)
                for i, mask in enumerate(parity_masks)
            ),
        )

    def offsets(self, spark: SparkSession, radius: int) -> DataFrame:
        """Return every ``offset`` with at most ``radius`` bits set, along with its ``syndrome``.

        XORing a word with an offset that has the same syndrome yields a codeword.
        """
        bit_flips = [
            bits
            for count in range(radius + 1)
            for bits in combinations(range(1, self.length + 1), count)
        ]
        return spark.createDataFrame(
            pa.table(
                {
                    "syndrome": pa.array(
                        [reduce(xor, bits, 0) for bits in bit_flips], pa.int32()
                    ),
                    "offset": pa.array(
                        [sum(1 << (bit - 1) for bit in bits) for bits in bit_flips],
                        pa.int64(),
                    ),
                }
            )
        )


def find_near_pairs(
    fingerprints: DataFrame, max_distance: int, code: HammingCode | None = None
) -> DataFrame:
    """Return each pair ``low`` < ``high`` of distinct 64-bit ``fingerprint`` values within ``max_distance`` bits once."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    code = code or HammingCode.suiting(fingerprints.count())
    word = code.fold(F.col("fingerprint"))
    # The input has few files and each row fans out about 100x, so repartition first to increase parallelism.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    words_df = repartitioned_df.withColumns(
        {"word": word, "syndrome": code.syndrome(word)}
    )

    def assign_to_anchors(radius: int, alias: str) -> DataFrame:
        joined_df = words_df.join(
            F.broadcast(code.offsets(fingerprints.sparkSession, radius)), "syndrome"
        )
        return joined_df.selectExpr(
            "word ^ offset AS anchor", f"fingerprint AS {alias}"
        )

    # The build side is a small fraction of each partition, so use a shuffle hash join to avoid sorting.
    build_df = assign_to_anchors(COVERING_RADIUS, "high").hint("shuffle_hash")
    probe_df = assign_to_anchors(COVERING_RADIUS + max_distance, "low")
    is_near = f"low < high AND bit_count(low ^ high) <= {max_distance}"
    return probe_df.join(build_df, "anchor").filter(is_near).drop("anchor")
