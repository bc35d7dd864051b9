"""Remove boilerplate lines whose template recurs across documents, such as bylines, notices and log lines.

Lines are routed through a fixed-depth parse tree, as in the Drain log parser (He et al., ICWS 2017): first by
token count, then by leading tokens. One leading token may be variable, so each line takes the wildcard branch at
one level, whichever leads to the most frequent leaf. Only lines in the same leaf can share a template.

Drain then merges a leaf's lines sequentially. This implementation instead counts token frequencies per leaf and
position, and keeps the tokens of a line that are about as frequent as most of its other tokens. That yields the
same kind of template through aggregation, independent of row order and leaf size. A nearly constant field becomes
a wildcard only in the few lines where its value differs. Such a *variant* is counted toward the recurring template
that it generalizes.

Masked tokens, such as numbers, match across all templates in a leaf, which makes the words of a less frequent
template look rare by comparison. Each line therefore gets up to two candidate parses, numbered by the ``reading``
column. The first compares word frequencies only with each other. That can mistake a value repeated in a few
documents for a constant, so the second also compares them with the masked tokens. A line is assigned the first parse
whose template recurs. A line with only masked tokens is its own template.

The module uses only native DataFrame operations; no Python runs on the executors.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillworks.llm.corpus import (
    WHITESPACE_PATTERN,
    bound,
    explode_lines,
    deduplicate_by_id,
    join_annotations,
    remove_lines,
)
from tillworks.operators.skew import skew_join
from tillworks.sources.tables import materialize

WILDCARD = "<*>"
# Tokens that are masked at any position: numbers, dates, codes, email addresses and URLs.
VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"
IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")
MAX_BROADCAST_LEAVES = 1_000_000
TEMPLATES_PER_BLOCK = 256
EXACT_MATCH_VARIANT = 2


@dataclass(frozen=True)
class TemplateRules:
    """Settings for parsing lines and deciding when a template counts as recurring.

    Attributes:
        min_documents: minimum number of documents in which a template must occur.
        leading_tokens: number of parse tree levels below the token count level.
        similarity: minimum fraction of a line's tokens that it must share with other lines of its template.
        min_common_tokens: minimum number of shared tokens, which prevents chance matches between short sentences.
        min_verbatim_texts: if set, a line also counts as recurring if it appears verbatim in at least this many
            distinct texts. Exact duplicate documents count once.
        min_verbatim_tokens: minimum number of tokens for a verbatim match.
    """

    min_documents: int = 10
    leading_tokens: int = 3
    similarity: float = 0.6
    min_common_tokens: int = 4
    min_verbatim_texts: int | None = None
    min_verbatim_tokens: int = 3


def drop_template_lines(
    documents: DataFrame,
    rules: TemplateRules = TemplateRules(),
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, and add ``n_removed_lines``.

    With ``keep_first``, each template is kept in the document with the smallest id, so heavily duplicated text is
    not lost entirely. Every document is returned, even if all its lines are removed. A line containing only numbers,
    email addresses and URLs is removed only if that exact line recurs. Blank lines and null texts are preserved.
    """
    documents = deduplicate_by_id(documents)
    recurring_lines = _find_recurring_lines(documents, rules)
    if keep_first:
        recurring_lines = recurring_lines.filter(col("doc_id") != col("first_doc_id"))
    return join_annotations(
        documents,
        recurring_lines.groupBy("doc_id").agg(
            collect_list("line_number").alias("removed")
        ),
        text=remove_lines(col("text"), col("removed")),
        n_removed_lines=zeroifnull(array_size("removed")).cast("bigint"),
    )


def find_template_lines(
    documents: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the lines that ``drop_template_lines`` would remove.

    Each row has ``doc_id``, a zero-based ``line_number``, the ``template`` with ``<*>`` for variable fields, and
    the template's document count (``documents``) and ``first_doc_id``.
    """
    documents = deduplicate_by_id(documents)
    recurring_lines = _find_recurring_lines(documents, rules)
    if rules.min_verbatim_texts is None:
        return recurring_lines
    with_text = recurring_lines.join(
        explode_lines(documents), ["doc_id", "line_number"]
    )
    return with_text.withColumn(
        "template", coalesce("template", _normalize_whitespace(col("line")))
    ).drop("line")


def _find_recurring_lines(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    parsed_lines = _parsed(_filter_frequent_leaves(documents, rules), rules)
    variants = materialize(
        _match_template_variants(
            parsed_lines, _find_recurring_templates(parsed_lines, rules)
        ),
        "variants",
    )
    # Variants appear twice after the union, but their original template is too rare to meet ``min_documents``.
    lines = parsed_lines.select(*variants.columns).unionByName(variants)
    recurring_templates = _find_recurring_templates(lines, rules)
    matches = skew_join(lines, recurring_templates, ["template_id"], spread_by="doc_id")
    if rules.min_verbatim_texts is not None:
        matches = matches.unionByName(
            _find_exact_duplicate_lines(documents, rules), allowMissingColumns=True
        )
    first_parse_aggs = (
        min_by(name, "reading").alias(name)
        for name in ("template", "documents", "first_doc_id")
    )
    return matches.groupBy("doc_id", "line_number").agg(*first_parse_aggs)


def _find_exact_duplicate_lines(
    documents: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Find lines that appear verbatim in enough distinct texts, regardless of leaf size. Only hashes are shuffled."""
    line = col("line")
    texts = documents.select("doc_id", "text", xxhash64("text").alias("text_id"))
    lines = explode_lines(texts, "text_id").withColumn(
        "line", _normalize_whitespace(line)
    )
    line_hashes = lines.withColumns(
        {"line_id": xxhash64(line), "length": _token_count(line)}
    ).drop("line")
    line_hashes = materialize(line_hashes, "line-hashes").filter(
        col("length") >= rules.min_verbatim_tokens
    )
    line_counts = line_hashes.groupBy("line_id").agg(
        count_distinct("text_id").alias("texts"),
        count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    frequent_lines = materialize(
        line_counts.filter(col("texts") >= rules.min_verbatim_texts), "verbatim-lines"
    )
    matches = skew_join(line_hashes, frequent_lines, ["line_id"], spread_by="doc_id")
    return matches.select(
        "doc_id",
        "line_number",
        lit(EXACT_MATCH_VARIANT).alias("reading"),
        "documents",
        "first_doc_id",
    )


def _find_recurring_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    templates = lines.groupBy("template_id").agg(
        count_distinct("doc_id").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
    )
    return materialize(
        templates.filter(col("documents") >= rules.min_documents), "templates"
    )


def _match_template_variants(
    parsed_lines: DataFrame, recurring_templates: DataFrame
) -> DataFrame:
    """Return lines whose rare template is a recurring one with extra wildcards, with the recurring ``template_id``.

    A matching template must contain the line's ``rarest_field``, its most selective constant token, so that is the
    join key. Each distinct rare template is compared with all such candidates and assigned the most frequent match.
    Templates that share a field are split into blocks so that a hot key does not end up in a single task.
    """
    rare_lines = materialize(
        skew_join(
            parsed_lines,
            recurring_templates,
            ["template_id"],
            "left_anti",
            spread_by="doc_id",
        ),
        "rare-lines",
    )
    rare_lines = rare_lines.dropna(subset="rarest_field").withColumnRenamed(
        "template_id", "rare_id"
    )
    first_doc_lines = parsed_lines.join(
        recurring_templates.withColumnRenamed("first_doc_id", "doc_id"),
        ["template_id", "doc_id"],
    )
    templates = first_doc_lines.select(
        "template_id", "leaf", "documents", col("template").alias("usual")
    ).distinct()
    tokens = posexplode(split("usual", " ")).alias("place", "token")
    template_fields = materialize(
        templates.select("template_id", "leaf", tokens)
        .select("template_id", _hash_field("place", "token").alias("rarest_field"))
        .join(rare_lines.select("rarest_field").distinct(), "rarest_field"),
        "template-fields",
    )
    block_counts = template_fields.groupBy("rarest_field").agg(
        ceil(count("*") / TEMPLATES_PER_BLOCK).alias("blocks")
    )
    candidates = materialize(
        skew_join(
            template_fields, block_counts, ["rarest_field"], spread_by="template_id"
        )
        .join(templates, "template_id")
        .select(
            "rarest_field",
            pmod("template_id", "blocks").alias("block"),
            "template_id",
            "documents",
            "usual",
        ),
        "candidate-templates",
    )
    rare_templates = rare_lines.select("rare_id", "template", "rarest_field").distinct()
    probes = skew_join(
        rare_templates, block_counts, ["rarest_field"], spread_by="rare_id"
    )
    probes = probes.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    candidate_pairs = skew_join(
        probes, candidates, ["rarest_field", "block"], spread_by="rare_id"
    )
    token_matches = zip_with(
        split("template", " "),
        split("usual", " "),
        lambda rare_token, candidate_token: rare_token.isin(WILDCARD, candidate_token),
    )
    most_frequent_template = max_by(
        "template_id", struct("documents", "template_id")
    ).alias("template_id")
    best_matches = materialize(
        candidate_pairs.filter(array_min(token_matches))
        .groupBy("rare_id")
        .agg(most_frequent_template),
        "nearest-templates",
    )
    variants = skew_join(rare_lines, best_matches, ["rare_id"], spread_by="doc_id")
    return variants.select(
        "doc_id", "line_number", "reading", "template", "template_id"
    )


def _filter_frequent_leaves(documents: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return lines whose ``leaf`` is large enough to hold a recurring template. Identical lines share a ``line_id``."""
    line = col("line")
    line_key = ["doc_id", "line_number"]
    lines = explode_lines(documents).withColumn("line", _normalize_whitespace(line))
    # Split only the leading tokens: most lines land in an infrequent leaf and never need full tokenization.
    leading_tokens = split(substring_index(line, " ", rules.leading_tokens), " ")
    line_features = lines.withColumns(
        {"length": _token_count(line), "head": leading_tokens}
    )
    paths = line_features.select(*lines.columns, explode(_leaves(rules)).alias("leaf"))
    leaf_counts = paths.groupBy("leaf").count()
    frequent_leaves = materialize(
        leaf_counts.filter(col("count") >= rules.min_documents), "leaves"
    )

    most_frequent_leaf = F.max(struct("count", "leaf"))["leaf"].alias("leaf")
    if frequent_leaves.count() <= MAX_BROADCAST_LEAVES:
        assigned_lines = (
            paths.join(broadcast(frequent_leaves), "leaf")
            .groupBy(*line_key, "line")
            .agg(most_frequent_leaf)
        )
    else:
        frequent_paths = skew_join(
            materialize(paths.drop("line"), "paths"),
            frequent_leaves,
            ["leaf"],
            spread_by="doc_id",
        )
        assigned_lines = lines.join(
            frequent_paths.groupBy(*line_key).agg(most_frequent_leaf), line_key
        )
    return materialize(assigned_lines.withColumn("line_id", xxhash64(line)), "lines")


def _normalize_whitespace(line: Column) -> Column:
    has_irregular_whitespace = reduce(or_, map(line.contains, IRREGULAR_WHITESPACE))
    return trim(
        when(
            has_irregular_whitespace,
            regexp_replace(line, f"{WHITESPACE_PATTERN}+", " "),
        ).otherwise(line)
    )


def _token_count(normalized_line: Column) -> Column:
    return (
        octet_length(normalized_line)
        - octet_length(replace(normalized_line, lit(" ")))
        + 1
    )


def _leaves(rules: TemplateRules) -> Column:
    """Return a line's candidate leaf hashes, built from ``length`` and ``head``: one per choice of wildcard level."""
    levels = range(rules.leading_tokens)

    def hash_leaf(wildcard_level: int) -> Column:
        path = (
            (
                lit(WILDCARD)
                if level == wildcard_level
                else _mask_variable_token(get("head", level))
            )
            for level in levels
        )
        return xxhash64("length", *path)

    return array_distinct(array(*map(hash_leaf, levels)))


def _parsed(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the template for each candidate parse (``reading``) of each line, computed once per distinct line."""
    distinct_lines = lines.groupBy("line_id", "leaf", "line").agg(
        count("*").alias("copies")
    )
    masked_lines = distinct_lines.withColumn(
        "tokens", transform(split("line", " "), _mask_variable_token)
    )
    variable_only_line = when(
        forall("tokens", lambda token: token == WILDCARD), col("line")
    )
    masked_lines = materialize(
        masked_lines.withColumn("wordless", variable_only_line).drop("line"),
        "distinct-lines",
    )
    literal_templates = masked_lines.dropna(subset="wordless").select(
        "line_id",
        lit(0).alias("reading"),
        col("wordless").alias("template"),
        col("line_id").alias("template_id"),
    )
    inferred_templates = _with_templates(
        masked_lines.filter(col("wordless").isNull()), rules
    )
    templates = materialize(
        inferred_templates.unionByName(literal_templates, allowMissingColumns=True),
        "line-templates",
    )
    parsed_lines = skew_join(
        lines.drop("leaf", "line"), templates, ["line_id"], spread_by="doc_id"
    )
    return materialize(parsed_lines.drop("line_id"), "parsed-lines")


def _with_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Infer each parse's ``template`` and ``rarest_field`` for lines with enough frequent tokens in their ``leaf``."""
    tokens = lines.select(
        "*",
        size("tokens").alias("length"),
        posexplode("tokens").alias("place", "token"),
    )
    fields = tokens.withColumn("field", _hash_field("place", "token")).drop("tokens")
    field_support = fields.groupBy("field").agg(F.sum("copies").alias("support"))
    frequent_fields = materialize(
        field_support.filter(col("support") >= rules.min_documents), "fields"
    )
    fields_by_support_desc = sort_array(
        collect_list(struct("support", "place", "token")), asc=False
    )
    line_fields = (
        skew_join(fields, frequent_fields, ["field"], spread_by="line_id")
        .groupBy("line_id", "leaf", "length")
        .agg(fields_by_support_desc.alias("fields"))
    )

    length = col("length")
    min_fields = greatest(
        ceil(length * rules.similarity).cast("int"),
        least(length, lit(rules.min_common_tokens)),
    )
    words = F.filter("fields", lambda field: field["token"] != WILDCARD)
    similar_lines = line_fields.filter(size("fields") >= min_fields).withColumn(
        "words", words
    )

    def select_constants(reference_field: Column) -> Column:
        return bound(
            reference_field["support"],
            lambda support: F.filter(
                "words", lambda word: 2 * word["support"] > support
            ),
        )

    reference_fields = get("words", least(min_fields, size("words")) - 1), get(
        "fields", min_fields - 1
    )
    parses = posexplode(array_distinct(array(*map(select_constants, reference_fields))))
    line_parses = similar_lines.select(
        "line_id", "leaf", "length", parses.alias("reading", "constants")
    )
    templates = line_parses.filter(size("constants") > 0).withColumn(
        "template", _render_template(col("constants"), length)
    )
    rarest_constant = element_at("constants", -1)
    return templates.select(
        "line_id",
        "leaf",
        "reading",
        "template",
        xxhash64("leaf", "template").alias("template_id"),
        _hash_field(rarest_constant["place"], rarest_constant["token"]).alias(
            "rarest_field"
        ),
    )


def _hash_field(position: Column | str, token: Column | str) -> Column:
    return xxhash64("leaf", position, token)


def _mask_variable_token(token: Column) -> Column:
    return when(token.rlike(VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _render_template(constants: Column, length: Column) -> Column:
    """Build the template string, with constant tokens at their positions and wildcards everywhere else."""

    def render(sorted_fields: Column) -> Column:
        def prepend_wildcards(field: Column, index: Column) -> Column:
            gap = (
                field["place"]
                - coalesce(get(sorted_fields, index - 1)["place"], lit(-1))
                - 1
            )
            return concat(repeat(lit(f"{WILDCARD} "), gap), field["token"])

        trailing_gap = length - element_at(sorted_fields, -1)["place"] - 1
        return concat(
            array_join(transform(sorted_fields, prepend_wildcards), " "),
            repeat(lit(f" {WILDCARD}"), trailing_gap),
        )

    return bound(
        sort_array(transform(constants, lambda field: field.dropFields("support"))),
        render,
    )
