"""Propagate licences from licence files down the directory tree."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.licenses.matching import MIN_SIMILARITY, match_licenses
from offblock.llm.licenses.templates import TEMPLATES
from offblock.llm.support.rows import spread_join
from offblock.scratch import materialize, pinned_step

# The SPDX term for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|apache|bsd|mit))?$"


@pinned_step
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per file: `doc_id`, `path`, `license`, `similarity`, its own `notice`, and `inherited_from`.

    A file's own notice takes precedence. Without one, it inherits from the nearest ancestor directory with
    a licence file (LICENSE, COPYING, etc.). If there are several, the highest similarity is chosen, with ties
    broken by path. A licence file that matches no template is `UNRECOGNISED`, which is also inherited,
    since its terms may differ from those higher in the tree. In all other cases the licence is null.

    Paths are split on slashes, and a file with a null path neither inherits nor propagates a licence. Null
    text is treated as empty, duplicate rows and paths are preserved, and other columns are ignored.
    """
    is_license_file = F.col("path").rlike(_LICENSE_FILE)
    matches = match_licenses(files, templates, min_similarity, keep=["doc_id", "path"])
    scanned_files = materialize(
        matches.withColumns(
            {
                "license": F.coalesce("license", F.when(is_license_file, UNRECOGNISED)),
                "directory": _parent_directories(F.col("path")),
                "serial": F.monotonically_increasing_id(),
            }
        )
    )
    sort_key = F.struct(-F.zeroifnull("similarity"), "path", "license", "similarity")
    license_files = scanned_files.filter(is_license_file).withColumnRenamed(
        "directory", "above"
    )
    directory_licenses = license_files.groupBy("above").agg(
        F.min(sort_key).alias("grant")
    )
    depths = F.sequence(F.lit(0), F.size("directory"))
    ancestor_path = F.explode(
        F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    )
    ancestors = materialize(
        scanned_files.select("directory")
        .dropna()
        .distinct()
        .withColumn("above", ancestor_path)
    )
    ancestor_licenses = spread_join(
        ancestors, directory_licenses, ["above"], by="directory"
    )
    nearest_licenses = ancestor_licenses.groupBy("directory").agg(
        F.max_by("grant", F.size("above")).alias("grant")
    )
    should_inherit = F.col("license").isNull()
    return spread_join(
        scanned_files, nearest_licenses, ["directory"], "left", by="serial"
    ).select(
        "doc_id",
        "path",
        F.coalesce("license", "grant.license").alias("license"),
        F.when(should_inherit, F.col("grant.similarity"))
        .otherwise(F.col("similarity"))
        .alias("similarity"),
        "notice",
        F.when(should_inherit, F.col("grant.path")).alias("inherited_from"),
    )


def _parent_directories(path: Column) -> Column:
    """Return the directory components of a file path as an array."""
    return F.array_remove(F.regexp_extract_all(path, F.lit("([^/]+)/")), ".")
