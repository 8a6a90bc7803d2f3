"""License detection: MinHash LSH over sliding windows finds candidate templates, and exact containment verifies them.

A license notice is a small fraction of its document, so windows are compared instead of full texts. Every template
window is indexed by each of its LSH bands. Document windows overlap by half, which guarantees a minimum similarity
between one of them and a window of any template the document contains. The band count is derived from that bound.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.llm.containment import (
    materialize_index,
    validate_rates,
    select_keyed_texts,
    min_required_shingles,
    with_shingles,
    verify_candidates,
)
from tiffin.llm.license_templates import create_templates_df
from tiffin.llm.rows import row_key, join_lookup
from tiffin.llm.words import index_range
from tiffin.session import materialize


@dataclass(frozen=True)
class Banding:
    """LSH parameters for hashing windows of up to ``window`` shingles, with ``rows`` MinHash values per band.

    The default window spans six words, the length of a one-line notice. Increase it if all templates are long.
    """

    shingle_words: int = 3
    window: int = 4
    rows: int = 2
    threshold: float = 0.8
    miss_rate: float = 1e-3

    def resemblance(self, length: int) -> float:
        """Return a lower bound on the best window pair's Jaccard similarity for a match of ``length`` shingles.

        For any alignment, the best document window shares at least the mean of any set of non-overlapping windows.
        """
        width = min(self.window, length)
        max_missing = length - min_required_shingles(length, self.threshold)

        def get_best_overlap(offset: int) -> int:
            num_full_windows = (length - offset) // width
            if num_full_windows:
                return width - max_missing // num_full_windows
            return max(length - offset, width - _stride(width) + offset) - max_missing

        min_overlap = min(map(get_best_overlap, range(_stride(width))))
        return max(min_overlap, 1) / (2 * width - max(min_overlap, 1))

    def bands(self, length: int) -> int:
        """Return the minimum band count for which ``1 - (1 - resemblance ** rows) ** bands >= 1 - miss_rate``."""
        collision_prob = self.resemblance(length) ** self.rows
        return (
            1
            if collision_prob == 1
            else ceil(log(self.miss_rate) / log(1 - collision_prob))
        )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    banding: Banding = Banding(),
) -> DataFrame:
    """Add ``licenses``, each matched ``license`` with its exact ``containment``, and ``license``, the best match.

    ``templates`` has ``license``, ``family`` and ``text`` columns and defaults to the common licenses. Containment is
    the fraction of a template's distinct shingles found in the document, ignoring case and punctuation. Licenses in a
    family differ by only a word or two, so only each family's best matches are listed. For a notice with substituted
    words that still meets the threshold, the false negative rate is at most ``miss_rate`` at any document length.

    A text that is null or has no words gets empty ``licenses`` and a null ``license``. Matches are sorted by license
    name, which also breaks ties. Duplicate documents get the same result. Templates with a null license or no words
    are ignored, a null family defaults to the license, and a template shorter than one shingle matches only a document
    with exactly those words. Empty input yields empty output, and existing columns with the output names are
    overwritten.
    """
    validate_rates(banding.threshold, banding.miss_rate)
    templates = (
        create_templates_df(documents.sparkSession) if templates is None else templates
    )
    valid_df = templates.filter("license IS NOT NULL").selectExpr(
        "license", "coalesce(family, license) AS family", "text"
    )
    targets_df = materialize(
        with_shingles(
            valid_df.distinct().withColumn("target", F.xxhash64("*")),
            banding.shingle_words,
        )
    )
    candidates_df = _find_candidates(documents, targets_df, banding)
    matches_df = verify_candidates(
        documents, targets_df, candidates_df, banding.shingle_words, banding.threshold
    )
    licenses_df = materialize(
        _select_best_per_family(
            matches_df.join(targets_df.select("target", "license", "family"), "target")
        )
    )
    return join_lookup(documents, row_key(), licenses_df).withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _find_candidates(
    documents: DataFrame, targets_df: DataFrame, banding: Banding
) -> DataFrame:
    """Return one row per LSH band collision between a document window and a template window."""
    band_counts = _bands_by_width(targets_df, banding)
    template_windows = _windows(
        F.least(F.size("shingles"), F.lit(banding.window)), stride=1
    )
    index_df = _compute_band_keys(
        targets_df.filter("size(shingles) > 0"),
        "target",
        template_windows,
        band_counts,
        banding,
    )
    doc_windows = F.concat(
        *(_windows(F.lit(width), _stride(width)) for width in band_counts)
    )
    probes_df = _compute_band_keys(
        with_shingles(select_keyed_texts(documents), banding.shingle_words),
        "key",
        doc_windows,
        band_counts,
        banding,
    )
    return probes_df.join(materialize_index(index_df), "band_key")


def _bands_by_width(targets_df: DataFrame, banding: Banding) -> dict[int, int]:
    """Map each window width in use to the largest band count required by any template with that width."""
    band_counts: dict[int, int] = {}
    for (length,) in (
        targets_df.select(F.size("shingles").alias("length"))
        .filter("length > 0")
        .distinct()
        .collect()
    ):
        width = min(banding.window, length)
        band_counts[width] = max(band_counts.get(width, 1), banding.bands(length))
    return dict(sorted(band_counts.items())) or {1: 1}


def _stride(width: int) -> int:
    return max(1, width // 2)


def _windows(width: Column, stride: int) -> Column:
    """Return a one-element array of a (``width``, ``starts``) struct. The last window aligns with the text's end."""
    last_start = F.size("shingles") - width
    starts = F.when(
        last_start >= 0, F.array_append(index_range(last_start, stride), last_start)
    )
    return F.array(F.struct(width.alias("width"), starts.alias("starts")))


def _compute_band_keys(
    df: DataFrame,
    id_col: str,
    windows: Column,
    band_counts: dict[int, int],
    banding: Banding,
) -> DataFrame:
    """Return one row of ``id_col`` and ``band_key`` per window and band.

    Each window's shingles are expanded into scalar columns so that hashing stays in whole-stage codegen. Narrower
    windows are padded with their last shingle, which does not affect the MinHash values.
    """
    shingle_names = [f"shingle_{i}" for i in range(max(2, banding.window))]
    shingle_cols = [
        F.col("shingles")[F.col("start") + F.least(F.lit(i), F.col("width") - 1)].alias(
            name
        )
        for i, name in enumerate(shingle_names)
    ]
    band_seeds = F.coalesce(
        *(
            F.when(
                F.col("width") == width,
                index_range(F.lit(num_bands * banding.rows), banding.rows),
            )
            for width, num_bands in band_counts.items()
        )
    )
    minhashes = [
        F.least(
            *(
                F.xxhash64(F.col(name).bitwiseXOR(F.col("seed") + row))
                for name in shingle_names
            )
        )
        for row in range(banding.rows)
    ]
    return (
        df.select(id_col, "shingles", F.inline_outer(windows))
        .select(id_col, "shingles", "width", F.explode("starts").alias("start"))
        .select(id_col, "width", *shingle_cols)
        .select(id_col, "width", *shingle_names, F.explode(band_seeds).alias("seed"))
        .select(id_col, F.xxhash64("width", *minhashes).alias("band_key"))
    )


def _select_best_per_family(matches_df: DataFrame) -> DataFrame:
    max_containment = F.max("containment").over(Window.partitionBy("key", "family"))
    return (
        matches_df.withColumn("family_best", max_containment)
        .filter("containment = family_best")
        .groupBy("key")
        .agg(
            F.min_by("license", F.struct(-F.col("containment"), "license")).alias(
                "license"
            ),
            F.sort_array(F.collect_set(F.struct("license", "containment"))).alias(
                "licenses"
            ),
        )
    )
