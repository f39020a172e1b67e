"""Template-based line deduplication, which detects boilerplate even when it contains a varying name or date.

Lines are parsed like log messages in Drain (He et al., 2017). Tokens that contain a digit are first masked with a
wildcard. A fixed-depth parse tree then groups lines by token count and leading tokens. Lines with rare leading tokens,
such as a name, are routed to a shared wildcard child and grouped by their next tokens. Within a leaf, positions where
lines differ also become wildcards, and lines whose template recurs across documents are dropped.

A log parser compares each line with the templates seen so far. This implementation aggregates token support per
position instead. That requires only sums, so leaves can be any size and the templates do not depend on row order.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    salted_join,
    text_or_empty,
    flatten_row_struct,
    join_annotations,
)
from hazecast.sources.scratch import (
    coalesce_small_result,
    materialize_lookup_table,
    broadcast_if_small,
    prompt_shuffle_cleanup,
    materialize_small,
    staged,
)

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT_PATTERN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateConfig:
    """Parameters for line parsing and boilerplate detection.

    Attributes:
        min_documents: A template is dropped if it occurs in at least this many documents with distinct texts.
        leading_tokens: Number of parse tree levels below the token count level.
        min_similarity: Minimum fraction of a line's non-leading tokens that must match its template.
        min_constants: Minimum number of tokens that must remain constant for any word to become a wildcard. Short
            sentences that differ by one word are common in ordinary prose.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_similarity: float = 0.5
    min_constants: int = 5


def _parse_lines(lines: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Replace ``line`` with its ``tokens``, their 96-bit hash ``shape``, and the ``leaf`` and ``wildcard_leaf`` keys."""
    line, tokens = F.col("line"), F.col("tokens")
    masked = F.when(
        line.rlike("[0-9]"), F.regexp_replace(line, _TOKEN_WITH_DIGIT_PATTERN, WILDCARD)
    ).otherwise(line)
    leaf = F.xxhash64(F.size(tokens), F.slice(tokens, 1, rules.leading_tokens))
    wildcard_leaf = F.xxhash64(
        -F.size(tokens), F.slice(tokens, rules.leading_tokens + 1, rules.leading_tokens)
    )
    pattern_hash = F.struct(
        F.xxhash64(tokens).alias("high"), F.hash(tokens).alias("low")
    )
    parsed = lines.withColumn("tokens", F.regexp_extract_all(masked, F.lit(r"\S+"), 0))
    return parsed.withColumns(
        {"leaf": leaf, "wildcard_leaf": wildcard_leaf, "shape": pattern_hash}
    ).drop("line")


def _find_candidate_patterns(
    docs: DataFrame, line_index: DataFrame, rules: TemplateConfig, exit_stack: ExitStack
) -> DataFrame:
    """Return one parsed example line and its document count (``weight``) for each pattern in a frequent leaf."""
    pattern_keys = ["leaf", "wildcard_leaf", "shape"]
    line_keys = [*DOC_KEY_COLUMNS, "line_no"]
    pattern_docs = line_index.groupBy(*pattern_keys, "text_key").agg(
        *[F.min(name).alias(name) for name in ("doc_id", "line_no")]
    )
    pattern_counts = pattern_docs.groupBy(*pattern_keys).agg(
        F.count("*").alias("weight"), F.min(F.struct(*line_keys)).alias("example")
    )

    def join_frequent_leaves(df: DataFrame, how: str) -> DataFrame:
        frequent_leaves = (
            df.groupBy("leaf")
            .agg(F.sum("weight").alias("total"))
            .filter(F.col("total") >= rules.min_documents)
        )
        return salted_join(df, frequent_leaves, "leaf", line_keys, how)

    with (
        staged(
            coalesce_small_result(
                pattern_counts.select("leaf", "wildcard_leaf", "weight", "example.*")
            ),
            "line-shapes",
        ) as patterns,
        staged(
            coalesce_small_result(join_frequent_leaves(patterns, "left")),
            "routed-shapes",
        ) as routed,
    ):
        rare = routed.filter("total IS NULL").select(
            F.col("wildcard_leaf").alias("leaf"), "weight", *line_keys
        )
        candidates = (
            routed.filter("total IS NOT NULL")
            .drop("wildcard_leaf")
            .unionByName(join_frequent_leaves(rare, "inner"))
        )
        annotations = candidates.groupBy(*DOC_KEY_COLUMNS).agg(
            F.collect_list(F.struct("line_no", "weight", "leaf")).alias("note")
        )
        annotations = exit_stack.enter_context(
            staged(coalesce_small_result(annotations), "example-lines")
        )
        example_docs = join_annotations(docs, broadcast_if_small(annotations), "inner")
    example_docs = example_docs.select(F.split("row.text", "\n").alias("lines"), "note")
    # Referencing `lines` twice stops the optimizer from inlining the split into the transform lambda.
    example_expr = (
        "struct(lines[n.line_no] AS line, n.weight AS weight, n.leaf AS reached)"
    )
    example_lines = example_docs.select(
        F.inline(
            F.expr(f"IF(size(lines) > 0, transform(note, n -> {example_expr}), NULL)")
        )
    )
    return (
        _parse_lines(example_lines, rules)
        .selectExpr("reached AS leaf", "shape", "tokens", "weight")
        .dropDuplicates(["shape"])
    )


def _derive_templates(patterns: DataFrame, rules: TemplateConfig) -> DataFrame:
    """Derive a ``template`` for each pattern (``shape``) that is similar enough to the others in its leaf.

    A token's support is the total weight of the leaf's patterns that have it at the same position. A line's top k
    tokens by support are constants, where k is set by ``min_similarity`` and ``min_constants``. So is any other token
    with more than half the support of the k-th. A template must have at least one constant that is not a wildcard.
    """
    n_tokens = F.size("tokens")
    n_leading = F.least(F.size("tokens"), F.lit(rules.leading_tokens))
    n_required = n_leading + F.ceil((n_tokens - n_leading) * rules.min_similarity)
    n_required = F.least(n_tokens, F.greatest(n_required, F.lit(rules.min_constants)))
    exploded_tokens = patterns.withColumns(
        {"size": n_tokens, "needed": n_required}
    ).select(
        "leaf",
        "shape",
        "weight",
        "size",
        "needed",
        F.posexplode("tokens").alias("position", "token"),
    )
    exploded_tokens = exploded_tokens.withColumn(
        "field", F.xxhash64("leaf", "position", "token")
    )
    token_support = (
        exploded_tokens.groupBy("field")
        .agg(F.sum("weight").alias("support"))
        .filter(F.col("support") >= rules.min_documents)
    )
    frequent_tokens = salted_join(exploded_tokens, token_support, "field", ["shape"])

    pattern_window = Window.partitionBy("shape")
    ranked_tokens = frequent_tokens.withColumn(
        "place", F.row_number().over(pattern_window.orderBy(F.desc("support")))
    )
    kth_support = F.max(
        F.when(F.col("place") == F.col("needed"), F.col("support"))
    ).over(pattern_window)
    constants = ranked_tokens.withColumn("weakest", kth_support).filter(
        "2 * support > weakest"
    )
    n_skipped = (
        F.col("position")
        - F.lag("position", 1, -1).over(pattern_window.orderBy("position"))
        - 1
    )
    parts = constants.withColumn(
        "part", F.concat(F.repeat(F.lit(f"{WILDCARD} "), n_skipped), "token")
    )
    template = F.concat(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "part")))["part"], " "
        ),
        F.repeat(F.lit(f" {WILDCARD}"), F.max("size") - F.max("position") - 1),
    )
    has_literal = F.bool_or(F.col("token") != WILDCARD)
    templates = parts.groupBy("shape").agg(
        template.alias("template"), has_literal.alias("has_literal")
    )
    return templates.filter("has_literal").select(
        "shape", "template", F.unhex(F.md5("template")).alias("template_id")
    )


def mine_templates(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find the recurring line templates in a corpus and the lines that match them.

    Texts are split on line feeds, and blank lines have no template. Rows with identical text count as one document,
    so duplicates alone never produce a template. A line repeated within a document also counts only once.

    Returns:
        The templates (``template_id``, ``template`` and ``n_documents``) and the matching lines (``template_id``,
        ``DOC_KEY_COLUMNS`` and a zero-based ``line_no``).
    """
    docs = select_keyed_texts(docs)
    lines = docs.select(
        *DOC_KEY_COLUMNS, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    parsed = _parse_lines(lines.filter(F.col("line").rlike(r"\S")), rules)
    line_keys = [*DOC_KEY_COLUMNS, "line_no"]
    # Most stages shuffle one row per line, so without cleanup the shuffle files would be larger than the corpus.
    with (
        prompt_shuffle_cleanup(docs.sparkSession),
        staged(parsed.drop("tokens"), "line-index") as line_index,
    ):
        with (
            ExitStack() as exit_stack,
            staged(
                coalesce_small_result(
                    _find_candidate_patterns(docs, line_index, rules, exit_stack)
                ),
                "crowded-shapes",
            ) as patterns,
        ):
            templates = materialize_small(
                _derive_templates(patterns, rules), "templates"
            )
        matched_lines = salted_join(
            line_index, templates.drop("template"), "shape", line_keys
        ).select("template_id", *line_keys)
        matched_lines = materialize_small(matched_lines, "template-lines")

    doc_counts = matched_lines.groupBy("template_id").agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    recurring_counts = doc_counts.filter(F.col("n_documents") >= rules.min_documents)
    recurring_templates = (
        templates.select("template_id", "template")
        .distinct()
        .join(recurring_counts, "template_id")
    )
    return recurring_templates, salted_join(
        matched_lines, recurring_counts.select("template_id"), "template_id", line_keys
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove every line that matches a recurring template from ``text``, keeping all rows of ``docs``.

    Drop near-duplicates first, because they share lines just as pages of the same site do. Other lines, including
    blank ones, are unchanged, and null text stays null. Adds or replaces the ``n_dropped_lines`` column.
    """
    lines_to_drop = (
        mine_templates(docs, rules)[1]
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("note"))
    )
    has_dropped_lines = F.col("note").isNotNull()
    lines = F.col("lines")
    kept_lines = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "note"),
        lambda line_no: lines[line_no],
    )
    with prompt_shuffle_cleanup(docs.sparkSession):
        annotated = join_annotations(
            docs, materialize_lookup_table(lines_to_drop, "dropped-lines")
        )
    results = annotated.withColumn(
        "lines", F.split(text_or_empty("row.text"), "\n")
    ).select(
        "row",
        F.when(has_dropped_lines, F.array_join(kept_lines, "\n"))
        .otherwise(F.col("row.text"))
        .alias("text"),
        F.when(has_dropped_lines, F.size("note"))
        .otherwise(0)
        .cast("long")
        .alias("n_dropped_lines"),
    )
    return flatten_row_struct(results, "text", "n_dropped_lines")
