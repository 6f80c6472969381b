"""Detect each file's license from its content, falling back to the nearest license file up the folder tree.

Passages are matched to templates by cosine similarity of sparse TF-IDF vectors over word unigrams and bigrams.
The implementation uses only DataFrame expressions and shuffles candidate passages rather than whole texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from playlog.llm.corpus import deduplicate_by_id, sanitize_text, working_space
from playlog.llm.license_templates import load_builtin_templates
from playlog.operators.columns import select_with_aliases
from playlog.operators.skew import lookup_join
from playlog.sources.scratch import materialize

UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE_PATTERN = r"(?i)^(\w+-)?((un)?licen[cs]e|copying|copyright)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
# A passage must contain at least one of these keywords to count as a header or notice.
LEGAL_KEYWORD_PATTERN = r"(?i)licen[cs]e|copyright|rights|permission|public domain|cc ?0|(released|distributed) under"
# Don't split a sentence before a digit, so that "v. 2.0" stays together.
SENTENCE_BOUNDARY_PATTERN = r"\r\n?|\n|(?<=[.!?])[ \t]+(?=[^\s\d])"
# A run of letters, or a version number without its trailing ".0".
WORD_PATTERN = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?"
MAX_TEMPLATE_WORDS = 100_000


def _words(text: Column) -> Column:
    """Tokenize text into lowercase words, normalizing the spelling of "license" and "version"."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(
        regexp_replace(normalized, r"v\.? ?(?=\d)", " version "), lit(WORD_PATTERN), 1
    )


def _compute_term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` (unigram or bigram) per ``passage``."""
    words = col("words")
    bigrams = zip_with(
        words, F.slice(words, 2, size(words)), lambda a, b: concat(a, lit(" "), b)
    )
    terms = select_with_aliases(
        passages, "passage", term=explode(concat(words, array_compact(bigrams)))
    )
    return terms.groupBy("passage", "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalize(weight: Column) -> Column:
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("passage")))


class _TemplateIndex:
    """Inverted index of license templates. IDF counts distinct licenses, since each can have many templates."""

    def __init__(self, templates: DataFrame):
        tokenized = select_with_aliases(
            templates.dropna(subset="license"),
            "license",
            words=_words(sanitize_text("text")),
        )
        self._rows = materialize(
            tokenized.distinct().withColumn("passage", xxhash64("license", "words"))
        )
        words = (
            self._rows.select(explode("words"))
            .distinct()
            .limit(MAX_TEMPLATE_WORDS + 1)
            .collect()
        )
        if len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have more than {MAX_TEMPLATE_WORDS} different words"
            )
        self.vocabulary = [word for (word,) in words]
        self._n_licenses = self._rows.select("license").distinct().count()

        terms = _compute_term_frequencies(self._rows).join(
            self._rows.drop("words"), "passage"
        )
        doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
        weighted = terms.withColumn("idf", self._idf(doc_freq))
        weighted = weighted.withColumn("share", _l2_normalize(col("tf") * col("idf")))
        posting = struct(col("passage").alias("template"), "share")
        self._index = materialize(
            weighted.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))
        )

    def _idf(self, doc_freq: Column) -> Column:
        return log((1 + self._n_licenses) / (1 + doc_freq)) + 1

    def best_matches(self, passages: DataFrame, threshold: float) -> DataFrame:
        """Return the best template's ``license``, ``similarity`` and ``n_words`` for each matching ``passage``."""
        terms = lookup_join(
            materialize(_compute_term_frequencies(passages)),
            self._index,
            ["term"],
            "left",
        )
        weighted = terms.withColumn(
            "weight", _l2_normalize(col("tf") * coalesce("idf", self._idf(lit(0))))
        )
        by_pair = weighted.select("passage", "weight", inline("postings")).groupBy(
            "passage", "template"
        )
        # Round so that floating-point summation order cannot affect tie-breaking.
        similarities = by_pair.agg(
            F.round(F.sum(col("weight") * col("share")), 9).alias("similarity")
        )
        metadata = select_with_aliases(
            self._rows, "license", template="passage", n_words=size("words")
        )
        candidates = materialize(similarities.filter(col("similarity") >= threshold))
        match = struct("license", "similarity", "n_words")
        best = min_by(match, struct(-col("similarity"), "license", "n_words")).alias(
            "best"
        )
        return (
            lookup_join(candidates, metadata, ["template"])
            .groupBy("passage")
            .agg(best)
            .select("passage", "best.*")
        )


def _extract_passages(
    files: DataFrame, vocabulary: list[str], keyword_pattern: str
) -> DataFrame:
    """Extract the ``words`` of each file's headers and notices, and of each license file's full text.

    A header is a run of consecutive lines or sentences, anywhere in the text, with at least half of their words
    in the template vocabulary. It is emitted whole, by paragraph and by line, since notices are often adjacent.
    """
    sentences = transform(
        split("text", SENTENCE_BOUNDARY_PATTERN), lambda sentence: _words(sentence)
    )
    exploded = files.filter(col("text").rlike(keyword_pattern)).select(
        "doc_id", posexplode(sentences).alias("place", "words")
    )
    n_in_vocab = size(F.filter("words", lambda word: word.isin(vocabulary)))
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    candidates = exploded.filter(2 * n_in_vocab >= size("words")).withColumns(
        {
            "run": col("place") - row_number().over(doc_window),
            "paragraph": count_if(size("words") == 0).over(doc_window),
        }
    )
    scopes = candidates.select(
        "*", posexplode(array("run", "paragraph", "place")).alias("scope", "number")
    )
    parts = sort_array(collect_list(struct("place", "words")))
    headers = scopes.groupBy("doc_id", "run", "scope", "number").agg(
        flatten(parts["words"]).alias("words")
    )
    headers = (
        headers.filter(array_join("words", " ").rlike(keyword_pattern))
        .select("doc_id", "words")
        .distinct()
    )
    license_texts = select_with_aliases(
        files.filter("is_license_file"), "doc_id", words=_words(col("text"))
    )
    return headers.union(license_texts).withColumn("passage", xxhash64("words"))


def _match_file_licenses(
    files: DataFrame, index: _TemplateIndex, threshold: float, keyword_pattern: str
) -> DataFrame:
    """For each matching file, return the ``license`` and ``similarity`` of the match covering the most words."""
    passages = materialize(_extract_passages(files, index.vocabulary, keyword_pattern))
    # Many files share the same header, so deduplicate passages before scoring.
    matches = materialize(
        index.best_matches(passages.select("passage", "words").distinct(), threshold)
    )
    file_matches = lookup_join(
        passages.select("doc_id", "passage"), matches, ["passage"]
    )
    sort_key = struct(
        -col("similarity") * col("n_words"), "license", -col("similarity")
    )
    best = min_by(struct("license", "similarity"), sort_key).alias("own")
    return materialize(file_matches.groupBy("doc_id").agg(best))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Map each ``folder`` to the license ``inherited`` from the nearest license file in or above it, if any."""
    declared = struct(
        coalesce("own.license", lit(UNRECOGNIZED)).alias("license"),
        "own.similarity",
        col("doc_id").alias("evidence_id"),
    )
    sort_key = struct(-coalesce("own.similarity", lit(0.0)), "doc_id")
    by_folder = files.filter("is_license_file").groupBy(col("folder").alias("ancestor"))
    declarations = materialize(
        by_folder.agg(min_by(declared, sort_key).alias("declared"))
    )

    # Resolve inheritance per folder so that ancestors are joined once per folder rather than once per file.
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folders = materialize(files.select("folder").dropna().distinct())
    ancestor_licenses = lookup_join(
        folders.withColumn("ancestor", explode(ancestors)), declarations, ["ancestor"]
    )
    nearest = max_by("declared", size("ancestor")).alias("inherited")
    return materialize(ancestor_licenses.groupBy("folder").agg(nearest))


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.75,
    keyword_pattern: str = LEGAL_KEYWORD_PATTERN,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return each file's ``doc_id``, ``path``, ``license``, ``similarity``, ``evidence_id`` and ``basis``.

    ``templates`` has ``license`` and ``text`` columns and defaults to the built-in templates. Paths are split on
    slashes and form a single tree, so they should be prefixed with the repository name. ``basis`` is one of:

    - ``header`` or ``license_file`` if the file itself matches a template. The match covering the most words is
      used, with ties broken by license name.
    - ``inherited`` if the license comes from the nearest enclosing folder with a license file. If that folder
      has several, the one with the highest similarity is used, with ties broken by lowest id. An unmatched
      license file yields ``NOASSERTION``, which blocks inheritance from more distant ancestors.
    - ``none`` otherwise, with null license columns.

    ``evidence_id`` identifies the file that determined the license. Files without text can only inherit a
    license, and files without a path cannot inherit one. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    spark = files.sparkSession
    path = col(path_column).cast("string")
    files = select_with_aliases(
        files,
        doc_id=col(id_column).cast("bigint"),
        path=path,
        text=sanitize_text(text_column),
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    with working_space(spark) as persist_result:
        files = deduplicate_by_id(files, "doc_id", col("text")).withColumns(
            {
                "folder": when(
                    size(path_parts) > 0, F.slice(path_parts, 1, size(path_parts) - 1)
                ),
                "is_license_file": try_element_at(path_parts, lit(-1))
                .rlike(LICENSE_FILE_PATTERN)
                .eqNullSafe(True),
            }
        )
        matches = _match_file_licenses(
            files,
            _TemplateIndex(templates or load_builtin_templates(spark)),
            threshold,
            keyword_pattern,
        )
        files = materialize(files.drop("text").join(matches, "doc_id", "left"))
        resolved = lookup_join(
            files, _resolve_inherited_licenses(files), ["folder"], "left"
        )

        has_direct_match = col("own").isNotNull()
        basis = (
            when(has_direct_match & col("is_license_file"), "license_file")
            .when(has_direct_match, "header")
            .when(col("inherited").isNotNull(), "inherited")
            .otherwise("none")
        )
        effective_license = coalesce(
            col("own").withField("evidence_id", col("doc_id")), "inherited"
        )
        result = select_with_aliases(
            resolved, "doc_id", "path", verdict=effective_license, basis=basis
        )
        return persist_result(result.select("doc_id", "path", "verdict.*", "basis"))
