"""Per-file license detection for source repositories.

Headers and license files are matched against templates by cosine similarity of sparse TF-IDF
vectors over all unigrams and the templates' bigrams. IDF is computed from the templates alone, so a
file's match does not depend on other files. A file that declares no license inherits one from the
nearest ancestor directory with a license file. Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylake.llm.documents import text_or_empty
from delaylake.llm.frames import constant, create_literal_df, stepwise
from delaylake.llm.license_templates import TEMPLATES, LicenseTemplate
from delaylake.operators.lookup import Lookup
from delaylake.tables.scratch import snapshot

UNRECOGNISED = "NOASSERTION"
LICENSE_KEYWORD_PATTERN = "(?i)licen[cs]|copyright|rights reserved|permission|redistribut|public domain|d under|cc0"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.\d+)*|\.lesser|\.lib)?(\.txt|\.md|\.rst)?$"
_SEPARATOR_LINE_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?)++"
_TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.\d++)*+"
_ITSELF = -1


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.7,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license for each row of ``files`` (documents with a ``repo`` and a ``path``).

    The full text is searched. Every comment block, paragraph and line matching the ``cues`` regex
    is a candidate header, as is the full text of a license file. Among candidates whose best
    template reaches ``min_similarity``, the one with the highest dot product is selected, so a full
    license outranks the "All rights reserved" it contains. Ties go to the earlier template.

    Output columns are ``doc_id``, ``repo``, ``path``, ``license``, ``basis`` (``header``,
    ``license_file``, ``inherited`` or ``none``), ``similarity`` and ``inherited_from`` (a
    directory, empty for the root). An unmatched license file is ``UNRECOGNISED`` and overrides
    those in parent directories. Distinct licenses in one directory are joined with ``AND``.

    Null or empty text has no header. A null path is treated as a file in the root. Files without a
    repo neither inherit nor propagate licenses. Duplicate rows are preserved.
    """
    with stepwise(files.sparkSession):
        candidates = snapshot(_extract_candidate_passages(files, cues))
        matches = _find_best_matches(candidates, templates, min_similarity)
        own_license = F.coalesce(
            "license", F.when(F.col("is_license_file"), UNRECOGNISED)
        )
        file_licenses = candidates.drop("passages").join(matches, "row_no", "left")
        file_licenses = snapshot(file_licenses.withColumn("license", own_license))
        ancestor_lookup = Lookup.store(_find_licensed_ancestors(file_licenses))
    has_own_license = F.col("license").isNotNull()
    basis = (
        F.when(F.col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(F.col("ancestor").isNotNull(), "inherited")
        .otherwise("none")
    )
    return ancestor_lookup.joined_to(
        file_licenses, ["repo", "directory"], "left"
    ).select(
        "doc_id",
        "repo",
        "path",
        F.coalesce("license", "ancestor_license").alias("license"),
        basis.alias("basis"),
        F.coalesce(
            "similarity", F.when(~has_own_license, F.col("ancestor_similarity"))
        ).alias("similarity"),
        F.when(~has_own_license, F.col("ancestor")).alias("inherited_from"),
    )


def _extract_candidate_passages(files: DataFrame, cues: str) -> DataFrame:
    """Parse each file's path and replace its text with the candidate header ``passages``."""
    path_parts = F.filter(
        F.split(text_or_empty("path"), "/"), lambda part: ~part.isin("", ".")
    )
    flagged = files.select(
        "doc_id", "repo", "path", "text", path_parts.alias("steps")
    ).withColumn(
        "is_license_file",
        F.coalesce(
            F.try_element_at("steps", F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ),
    )
    segments = F.concat(
        F.array(F.when(F.col("is_license_file"), F.col("text"))),
        F.regexp_extract_all("text", F.lit(_COMMENT_BLOCK_PATTERN), 0),
        F.split("text", _SEPARATOR_LINE_PATTERN),
        F.split("text", "\n"),
    )
    passages = F.filter(F.array_distinct(segments), lambda segment: segment.rlike(cues))
    directory_parts = F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0)))
    return flagged.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "repo",
        "path",
        "is_license_file",
        F.array_join(directory_parts, "/").alias("directory"),
        F.when(F.col("text").rlike(cues), passages).alias("passages"),
    )


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each ``term`` per ``text``, without a shuffle."""
    normalized_text = F.regexp_replace(F.lower("text"), r"(?<=\d)\.0\b", "")
    words = F.regexp_extract_all(normalized_text, F.lit(_TERM_PATTERN), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    terms = F.col("terms")
    run_starts = F.transform(
        terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i - 1)), i)
    )
    frequencies = F.zip_with(
        "starts",
        F.slice("starts", 2, F.size("starts")),
        lambda start, end: F.struct(
            terms[start].alias("term"),
            (1 + F.ln(F.coalesce(end, F.size(terms)) - start)).alias("tf"),
        ),
    )
    return (
        texts.select(*keys, words.alias("words"))
        .select(
            *keys,
            F.sort_array(F.concat("words", F.array_compact(bigrams))).alias("terms"),
        )
        .withColumn("starts", F.array_compact(run_starts))
        .select(*keys, F.inline(frequencies))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and L2-normalized weight per template."""
    records = [
        {"template_no": i, "text": template.text}
        for i, template in enumerate(templates)
    ]
    texts = create_literal_df(spark, records, "template_no: int, text: string")
    idf = f"1 + ln({len(templates) + 1} / (count(*) OVER (PARTITION BY term) + 1))"
    norm = "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template_no))"
    return (
        _term_frequencies(texts, "template_no")
        .selectExpr("*", f"{idf} AS idf")
        .selectExpr(
            "term",
            "idf",
            f"struct(template_no, tf * idf / {norm} AS weight) AS posting",
        )
        .groupBy("term", "idf")
        .agg(F.collect_list("posting").alias("postings"))
    )


def _find_best_matches(
    candidates: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    """Return the ``license`` and ``similarity`` for each ``row_no`` with a matching passage.

    The index size depends only on the templates, so it is broadcast and dot products are summed
    map-side. A passage's dot product with itself gives its squared L2 norm.
    """
    passages = candidates.select(
        "row_no", F.posexplode("passages").alias("passage_no", "text")
    )
    index = F.broadcast(_build_template_index(candidates.sparkSession, templates))
    tf_idf = F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(len(templates) + 1)))
    self_posting = F.array(
        F.struct(F.lit(_ITSELF).alias("template_no"), tf_idf.alias("weight"))
    )
    dot_products = (
        _term_frequencies(passages, "row_no", "passage_no")
        .join(index, "term", "left")
        # Drop out-of-vocabulary bigrams, or one changed word would count as three rare terms.
        .filter("idf IS NOT NULL OR NOT contains(term, ' ')")
        .select(
            "*", F.inline(F.coalesce(F.concat("postings", self_posting), self_posting))
        )
        .groupBy("row_no", "passage_no", "template_no")
        .agg(F.round(F.sum(tf_idf * F.col("weight")), 9).alias("product"))
    )
    is_self_product = F.col("template_no") == _ITSELF
    rank = F.struct("product", (-F.col("template_no")).alias("earliness"))
    matches = (
        dot_products.groupBy("row_no", "passage_no")
        .agg(
            F.max(F.when(~is_self_product, rank)).alias("best"),
            F.sqrt(F.max(F.when(is_self_product, F.col("product")))).alias("length"),
        )
        .withColumn("similarity", F.round(F.col("best.product") / F.col("length"), 6))
        .filter(F.col("similarity") >= min_similarity)
    )
    licenses = constant([template.license for template in templates], "array<string>")
    return (
        matches.groupBy("row_no")
        .agg(
            F.max(F.struct("best.product", "best.earliness", "similarity")).alias(
                "best"
            )
        )
        .select(
            "row_no",
            licenses[-F.col("best.earliness")].alias("license"),
            "best.similarity",
        )
    )


def _find_licensed_ancestors(file_licenses: DataFrame) -> DataFrame:
    """Find each directory's nearest ``ancestor`` (including itself) that has a license file."""
    licensed_dirs = (
        file_licenses.filter("is_license_file")
        .groupBy("repo", F.col("directory").alias("ancestor"))
        .agg(
            F.array_join(F.sort_array(F.collect_set("license")), " AND ").alias(
                "ancestor_license"
            ),
            F.min("similarity").alias("ancestor_similarity"),
        )
    )
    path_parts = F.array_remove(F.split("directory", "/"), "")
    ancestors = (
        file_licenses.select("repo", "directory")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(path_parts))))
        .withColumn(
            "ancestor", F.array_join(F.slice(path_parts, 1, F.col("depth")), "/")
        )
    )
    nearest = F.max_by(
        F.struct("ancestor", "ancestor_license", "ancestor_similarity"), "depth"
    )
    return (
        Lookup.store(licensed_dirs)
        .joined_to(ancestors, ["repo", "ancestor"])
        .groupBy("repo", "directory")
        .agg(nearest.alias("nearest"))
        .select("repo", "directory", "nearest.*")
    )
