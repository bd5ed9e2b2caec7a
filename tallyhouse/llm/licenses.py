"""Detect the licence of each file in a source tree, using only Spark SQL functions.

Candidate notices (passages that mention licensing) are matched to templates by TF-IDF cosine similarity. Vectors are
stored as (term, weight) rows, so a notice is only compared with templates that share a term with it. A file without
a notice inherits from the licence file in its nearest ancestor directory, resolved by a join on ancestor paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    unhex,
    when,
    zip_with,
)

from tallyhouse.functions.text import exprs
from tallyhouse.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    build_standard_templates,
)
from tallyhouse.llm.rows import (
    ROW_KEY,
    column,
    row_key_columns,
    text_of,
    unwrap_rows,
    wrapped,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import ScratchSpace, materialize

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
# Every notice contains at least one of these keywords. Multi-word phrases may span a line break.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights\W+reserved|public\W+domain|redistribut|permission|(released|distributed)\W+under"

# Matches a block comment, consecutive comment lines, or otherwise a single line.
_HEADER = r"(?m)^[ \t]*+/\*(?s:.*?)(?:\*/|\z)|(?:^[ \t]*+(?:#|//|--|;|%|\*)[^\n]*+\n?)++|[^\n]++"
# Matches a line with no alphanumeric characters, or a docstring or block comment delimiter.
_PARAGRAPH_BREAK = r"""\n[^\p{L}\p{N}\n]*+\n|"{3}|'{3}|<!--|-->|/\*|\*/"""
_SENTENCE_BREAK = r"""[.!?](?<!\b[vV]\.)["')]*+\s++"""


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.5,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add each file's `license`, its `similarity` score and the `license_path` that declares it, and drop the text.

    `templates` must have `license` and `text` columns. Every file is scanned in full, regardless of its name. Candidate
    notices are the comment blocks, lines, sentences and paragraphs that match `keyword_pattern` (case-insensitive),
    consecutive runs of such sentences or paragraphs regardless of line wrapping, and the full text. A file's own best
    match scoring at least `min_similarity` takes precedence, falling back to the best-matching licence file in the
    nearest directory. Ties are broken by licence, then path, ascending. With no match, all three columns are null.

    Paths are slash-separated. A file with null or empty text can only inherit a licence, and one with a null path can
    only match on its own text. Duplicate paths and duplicate rows are evaluated independently. Other columns pass
    through unless they share a name with an output column. Empty input produces empty output.
    """
    spark = files.sparkSession
    templates = build_standard_templates(spark) if templates is None else templates
    path = column(path_column).cast("string")
    is_license_file = path.rlike(_LICENSE_FILE)
    rows = wrapped(
        files,
        *row_key_columns(path_column, text_column),
        path.alias("path"),
        regexp_replace(concat(lit("/"), path), "/+[^/]*$|/(?=/)", "").alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        _extract_notices(text_of(text_column), keyword_pattern).alias("notices"),
        leave_out=text_column,
    )
    rows = materialize(rows)
    with ScratchSpace(spark) as scratch:
        notices = rows.select(
            *ROW_KEY,
            "path",
            "directory",
            "is_license_file",
            explode("notices").alias("words"),
        )
        notices = notices.withColumn("notice", unhex(md5("words")))
        matches = _match_templates(
            notices.select("notice", "words").distinct(),
            templates,
            min_similarity,
            scratch,
        )
        declared = (
            lookup_join(notices.drop("words"), matches, "notice")
            .groupBy(*ROW_KEY, "directory", "is_license_file")
            .agg(F.min(col("match").withField("path", col("path"))).alias("own"))
        )
        declared = materialize(declared)
    inherited = _resolve_inherited_licenses(
        rows.select("directory").distinct(), declared
    )
    rows = lookup_join(
        lookup_join(rows, declared.select(*ROW_KEY, "own"), ROW_KEY, "left"),
        inherited,
        "directory",
        "left",
    )
    resolved = coalesce("own", "inherited")
    output_columns = {
        "license": resolved["license"],
        "similarity": -resolved["distance"],
        "license_path": resolved["path"],
    }
    return unwrap_rows(rows.withColumns(output_columns), *output_columns)


def _normalise_text(text: Column) -> Column:
    """Normalise text to lower-case words separated by single spaces, keeping version numbers as one word."""
    words = regexp_extract_all(lower(text), lit(r"\d++(?:\.\d++)++|[\p{L}\p{N}]++"), 0)
    return replace(array_join(words, " "), lit("licence"), lit("license"))


def _extract_notices(text: Column, keyword_pattern: str) -> Column:
    def has_keyword(segment: Column) -> Column:
        return segment.rlike(f"(?i){keyword_pattern}")

    def merge_adjacent(segments: Column) -> Column:
        """Merge adjacent matching segments, with and without each following one, which may be a grant or disclaimer."""
        matching = transform(
            segments, lambda segment: when(has_keyword(segment), segment)
        )
        lagged = array_prepend(segments, "")
        with_next = zip_with(
            segments,
            lagged,
            lambda curr, prev: when(has_keyword(curr) | has_keyword(prev), curr),
        )
        joined = concat_ws(
            "\0", *(array_join(masked, "\n", "\0") for masked in (matching, with_next))
        )
        return F.filter(split(joined, r"\x00"), has_keyword)

    def trim_to_keyword_lines(passage: Column) -> Column:
        """Trim surrounding code and lists, which have no full stop and so merge into the first and last sentences."""
        return regexp_extract(
            passage,
            rf"(?im)^.*?(?:{keyword_pattern})(?:(?s:.*)(?:{keyword_pattern}))?.*",
            0,
        )

    headers = regexp_extract_all(text, lit(_HEADER), 0)
    paragraphs = split(text, _PARAGRAPH_BREAK)
    sentences = split(text, f"{_PARAGRAPH_BREAK}|{_SENTENCE_BREAK}")
    passages = flatten(
        transform(
            merge_adjacent(sentences), lambda x: array(x, trim_to_keyword_lines(x))
        )
    )
    candidates = concat(
        array(text),
        headers,
        paragraphs,
        merge_adjacent(paragraphs),
        sentences,
        passages,
    )
    notices = F.filter(array_distinct(candidates), has_keyword)
    return when(has_keyword(text), array_distinct(transform(notices, _normalise_text)))


def _match_templates(
    notices: DataFrame,
    templates: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the best template `match` for each `notice` that reaches `min_similarity`. Better matches sort first."""
    templates = templates.filter("license IS NOT NULL").select(
        "license", _normalise_text(text_of("text")).alias("words")
    )
    templates = templates.distinct().withColumn("notice", unhex(md5("words")))
    weights = scratch.store(
        _build_tfidf_vectors(
            notices.unionByName(templates, allowMissingColumns=True), scratch
        )
    )
    postings = (
        weights.filter("license IS NOT NULL")
        .groupBy("term")
        .agg(
            expr(
                "collect_list(struct(license, notice AS template, weight AS template_weight)) AS postings"
            )
        )
    )
    match_expr = f"struct(license = '{ALL_RIGHTS_RESERVED}' AS grants_nothing, -similarity AS distance, license)"
    return (
        lookup_join(weights.filter("license IS NULL").drop("license"), postings, "term")
        .selectExpr("notice", "weight", "inline(postings)")
        .groupBy("notice", "license", "template")
        .agg(expr("round(sum(weight * template_weight), 6) AS similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("notice")
        .agg(expr(f"min({match_expr}) AS match"))
    )


def _build_tfidf_vectors(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute the TF-IDF `weight` of each `term` (unigram or bigram) in each text, with IDF taken over all texts.

    All terms count towards the L2 norm, but only template terms are returned, as no others affect the dot product.
    """
    texts = scratch.store(texts.withColumn("words", split("words", " ")))
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> concat(word, ' ', next))"
    term_counts = (
        texts.repartition("notice")
        .selectExpr(
            "notice",
            "license",
            f"explode(concat(words, array_compact({bigrams_expr}))) AS term",
        )
        .groupBy("notice", "license", "term")
        .agg(expr("count(*) AS uses"))
    )
    # Most bigrams occur in only one text, so the lookup can omit them and default the document frequency to 1.
    doc_freqs = term_counts.groupBy("term").agg(
        *exprs("count(*) AS holders", "count(license) > 0 AS in_template")
    )
    idf_expr = f"1 + ln({texts.count() + 1} / (coalesce(holders, 1) + 1))"
    terms_expr = (
        "collect_list(struct(term, weight)) FILTER (WHERE in_template) AS terms"
    )
    return (
        lookup_join(
            term_counts, doc_freqs.filter("holders > 1 OR in_template"), "term", "left"
        )
        .selectExpr(
            "notice",
            "license",
            "term",
            "in_template",
            f"(1 + ln(uses)) * ({idf_expr}) AS weight",
        )
        .groupBy("notice", "license")
        .agg(*exprs(terms_expr, "sqrt(sum(weight * weight)) AS norm"))
        .selectExpr("notice", "license", "norm", "inline(terms)")
        .selectExpr("notice", "license", "term", "weight / norm AS weight")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Resolve each `directory`'s licence from its own licence files, or else from those of its nearest ancestor."""
    dir_licenses = (
        declared.filter("is_license_file")
        .groupBy(expr("directory AS ancestor"))
        .agg(expr("min(own) AS own"))
    )
    ancestors = directories.selectExpr(
        "directory", "explode(sequence(1, size(split(directory, '/')))) AS depth"
    )
    ancestors = ancestors.selectExpr(
        "*", "substring_index(directory, '/', depth) AS ancestor"
    )
    return (
        lookup_join(ancestors, dir_licenses, "ancestor")
        .groupBy("directory")
        .agg(expr("max_by(own, depth) AS inherited"))
    )
